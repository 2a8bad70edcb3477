"""Preparation of text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.  Nothing else in the
package imports this subpackage.
"""

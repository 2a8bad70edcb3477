"""String functions with JVM semantics: native expressions and user functions agree."""

import pytest
from pyspark.sql import functions as F

from tempest.functions import scaled_string_hash, split_pieces, utf16_length
from tempest.functions.user import jvm_hash, register_scaled_hash, register_split, scaled_hash, split_udtf, split_words

HASHES = [
    ("", 0),
    ("a", 119),
    ("温度", 1105107),
    ("😀", 2180665),
    ("signup", -1110034783),
    ("polygenelubricants", -2147483648),
    ("sensor_1", 1552401513),
    ("sensor_6", 1552401520),
    ("sensor_7", 1552401521),
    ("sensor_10", 579159025),
]


@pytest.fixture(scope="module")
def words(spark):
    values = [h[0] for h in HASHES] + ["a__b", "_a", "a__", "___", "_", "Sensor_1 ", "é", "é", None]
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_scaled_hash_matches_known_values(spark, words):
    got = dict(words.select("v", scaled_string_hash("v", 1.23).alias("h")).collect())
    for text, want in HASHES:
        assert got[text] == want, text
    assert got[None] is None


def test_scaled_hash_saturates_and_truncates(spark):
    df = spark.createDataFrame([("purchase",), ("a",)], "v string")
    got = dict(df.select("v", scaled_string_hash("v", 2.0).alias("h")).collect())
    assert got == {"purchase": 2147483647, "a": 194}


def test_python_hash_equals_native(spark, words):
    rows = words.select("v", scaled_string_hash("v", 1.23).alias("h")).collect()
    for v, h in rows:
        assert scaled_hash(v, 1.23) == h
    assert jvm_hash("") == 0 and jvm_hash("a") == 97


def test_user_hash_function_in_sql_and_dataframe(spark, words):
    fn = register_scaled_hash(spark, "hashCode", 2.0)
    words.createOrReplaceTempView("words")
    sql = sorted(spark.sql("SELECT v, hashCode(v) AS h FROM words").collect(), key=str)
    df = sorted(words.select("v", fn("v").alias("h")).collect(), key=str)
    native = sorted(words.select("v", scaled_string_hash("v", 2.0).alias("h")).collect(), key=str)
    assert sql == df == native


@pytest.mark.parametrize(
    "text,pieces",
    [("a__b", ["a", "", "b"]), ("_a", ["", "a"]), ("a__", ["a"]), ("", [""]), ("___", []), ("sensor_1", ["sensor", "1"])],
)
def test_split_pieces(spark, text, pieces):
    got = spark.createDataFrame([(text,)], "v string").select(split_pieces("v").alias("p")).first().p
    assert got == pieces
    assert [w for w, _ in split_words(text)] == pieces


def test_utf16_length(spark):
    df = spark.createDataFrame([("😀",), ("温度",), ("",), (None,)], "v string")
    assert [r.n for r in df.select(utf16_length("v").alias("n")).collect()] == [2, 2, 0, None]


def test_user_split_function_equals_native(spark, words):
    fn = split_udtf("_")
    lateral = words.lateralJoin(fn(F.col("v").outer())).select("v", "word", "length").collect()
    native = (
        words.select("v", F.explode(split_pieces("v")).alias("word"))
        .select("v", "word", utf16_length("word").alias("length"))
        .collect()
    )
    assert sorted(lateral, key=str) == sorted(native, key=str)


def test_user_split_function_on_a_stream(spark, scratch_dir):
    import tempfile

    from tempest.schemas import SEQ_READING_SCHEMA

    src = tempfile.mkdtemp(dir=scratch_dir)
    rows = [(1, "a__b", 1, 1.0), (2, "___", 2, 2.0), (3, None, 3, 3.0), (4, "😀_x_", 4, 4.0)]
    spark.createDataFrame(rows, SEQ_READING_SCHEMA).write.parquet(src + "/in")
    register_split(spark, "split_words", "_")
    spark.readStream.schema(SEQ_READING_SCHEMA).parquet(src + "/in").createOrReplaceTempView("sensor_stream")
    out = spark.sql("SELECT seq, id, t.word, t.length FROM sensor_stream, LATERAL split_words(id) t")
    query = out.writeStream.format("memory").queryName("split_stream").trigger(availableNow=True).start()
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM split_stream").collect())
    assert got == [(1, "a__b", "", 0), (1, "a__b", "a", 1), (1, "a__b", "b", 1), (4, "😀_x_", "x", 1), (4, "😀_x_", "😀", 2)]

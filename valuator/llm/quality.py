"""Quality rules for documents: word and symbol counts, repetition, and lines that
many documents of one host share.

Everything is built from Spark SQL functions; one scan reads the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import BLANKS, SPACE, stored, text_of
from valuator.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A longer line may be prose that versions of one article share, so one text keeps it.
SHORT_LINE_WORDS = 15
#: A line is removed if over this share of its host's documents have it, and over so many at least.
MAX_SHARE = 0.01
MAX_DOCUMENTS = 20
#: A document is depleted if removed lines held more than this share of its words.
MAX_REMOVED_SHARE = 0.7


def _line_words(line: Column) -> Column:
    return F.size(F.split(F.btrim(line, F.lit(BLANKS)), SPACE))


def _line_hash(line: Column) -> Column:
    """Lines are the same if they differ only in letter case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(BLANKS)), SPACE, " ")))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def _repeated_words(windows: str) -> Column:
    """Words that lie in a three-word window found more than once.

    Sorting puts equal windows side by side; a text without equal windows skips it.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0 ELSE
          transform(array(sort_array(transform({windows}, (h, i) -> struct(h, i)))), s ->
            size(array_distinct(flatten(transform(
              filter(s, (x, i) -> x.h = get(s, i - 1).h OR x.h = get(s, i + 1).h),
              x -> array(x.i, x.i + 1, x.i + 2))))))[0] END""").cast("long")


def text_statistics(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Base counts of each text and its lines, as hash and number of words."""
    text = F.col("_text")
    parts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), text_of(text_col).alias("_text")
    ).select("doc_id", "host", "_text", F.btrim(text, F.lit(BLANKS)).alias("_inner")).select(
        "doc_id", "host", "_text", F.xxhash64("_text").alias("text_hash"),
        F.when(F.col("_inner") == "", F.array().cast("array<string>")).otherwise(F.split("_inner", SPACE)).alias("_words"),
        F.filter(F.split(text, "\n"), _has_word).alias("_lines"))
    windows = F.expr("""transform(slice(_words, 1, greatest(0, size(_words) - 2)),
                                  (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))""")
    lines = F.transform("_lines", lambda x: F.struct(_line_hash(x).alias("line"), _line_words(x).alias("words")))
    return parts.withColumn("_windows", windows).select(
        "doc_id", "host", "text_hash", F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("_windows").alias("n_repeat_words"), lines.alias("lines"))


def frequent_lines(rows: DataFrame, max_share: float = MAX_SHARE, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """`host` and `line` of the lines above the limits, and `keeper`, the least hash of a text with it.

    Documents with equal texts count once, so copies do not make a line frequent.
    """
    hosts = rows.groupBy("host").agg(F.count_distinct("text_hash").alias("documents")).select(
        F.col("host").alias("of"), "documents")
    lines = (rows.select("host", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
             .groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n"), F.min("text_hash").alias("keeper"))
             .where(F.col("n") > max_documents))
    return (lines.join(hosts, F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("n") > max_share * F.col("documents")).select("host", "line", "keeper"))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Base counts and verdict of every row.

    `base_failed`: fewer than 50 words, or over half of them in repeated three-word
    windows.  `kept`: not `base_failed`, and most words remain once the lines that many
    documents of the host share are gone.  Of those lines, the ones of over `SHORT_LINE_WORDS`
    words stay in one text, so that an article in many versions is not lost with all of
    them.  `frequent` lists the hashes of the lines that go, or is null.  A null text has no words; null hosts form one host.  Repeated rows get the same
    values each; other columns are ignored.
    """
    rows = stored(text_statistics(docs, id_col, text_col, host_col), "text-statistics")
    lines = rows.select("doc_id", "host", "text_hash", F.posexplode("lines").alias("at", "l")).select(
        F.col("doc_id").alias("of_id"), F.col("host").alias("of_host"), F.col("text_hash").alias("of_hash"), "at", "l.*")
    frequent = frequent_lines(rows)
    removed = (lines.join(frequent, F.col("of_host").eqNullSafe(F.col("host")) & (lines["line"] == frequent["line"])
                          & ((F.col("words") <= SHORT_LINE_WORDS) | (F.col("of_hash") != F.col("keeper"))), "left_semi")
               .groupBy("of_id", "of_hash").agg(F.collect_set(F.struct("at", "line", "words")).alias("gone")))
    left_out = F.expr("coalesce(aggregate(gone.words, 0L, (a, b) -> a + b), 0L)")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.join(removed, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (left_out <= MAX_REMOVED_SHARE * F.col("n_words"))).alias("kept"),
                    left_out.alias("n_removed_words"), F.array_distinct("gone.line").alias("frequent")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, without their hosts' frequent lines.

    All columns stay, and `n_chars`, if there is one, follows the text.
    """
    verdicts = judged(docs).where("kept").select(
        F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"), F.col("frequent").alias("_frequent")).distinct()
    rows = docs.join(verdicts, F.col("doc_id").eqNullSafe(F.col("_of")) & (F.xxhash64(text_of()) == F.col("_hash")))
    rest = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda x: ~F.array_contains("_frequent", _line_hash(x))), "\n")
    rows = rows.withColumn("text", F.when(F.col("_frequent").isNull(), F.col("text")).otherwise(rest))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read_table(spark, source_dir, "documents")).drop("text_hash", "frequent")

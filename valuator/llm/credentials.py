"""Credentials in documents, told apart by who else has them.

Candidates are found by pattern.  A value that many owners have is an example copied
from a manual; one that a single owner has looks live.  Only digests of values are kept.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuator.llm.common import stored, text_of
from valuator.sources.tables import read_table

ASSIGNED = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
OPAQUE = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,})"
#: Kind, pattern, group that holds the value, and the value's least length.  The first three
#: always count; an opaque string counts only if it looks live.
KINDS = [("assign", ASSIGNED, 2, 8), ("access", r"(AKIA[A-Z0-9]+)", 1, 16), ("hex", r"([0-9a-f]{32,})", 1, 32),
         ("opaque", OPAQUE, 1, 24)]
BASE_KINDS = 3
#: The cheapest sign that a text may hold a candidate.
HINT = rf"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{{32}}|{OPAQUE}"
MAX_OWNERS = 1
MAX_REPOSITORIES = 3


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
               repository_col: str = "doc_id") -> DataFrame:
    """One row per candidate: place in the text (code points, end exclusive), kind and digest.

    A pattern's matches are placed by adding up the lengths of matches and of the gaps
    between them.
    """
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).cast("string").alias("owner"),
                         F.col(repository_col).cast("string").alias("repository"), text_of(text_col).alias("_text"))
             .where(F.col("_text").rlike(HINT)).withColumn("text_hash", F.xxhash64("_text")))
    found = F.array(*[F.struct(
        F.lit(i).alias("kind"), F.lit(least).alias("least"),
        F.arrays_zip(F.split("_text", pattern).alias("gap"),
                     F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all("_text", F.lit(pattern), F.lit(group)).alias("value")).alias("all"))
        for i, (_, pattern, group, least) in enumerate(KINDS)])
    key = ["doc_id", "text_hash", "owner", "repository", "kind"]
    matches = (texts.select("doc_id", "text_hash", "owner", "repository", F.explode(found).alias("f"))
               .select("doc_id", "text_hash", "owner", "repository", "f.kind", "f.least",
                       F.posexplode("f.all").alias("number", "m"))
               .select(*key, "least", "number", F.length("m.gap").alias("gap"), F.length("m.whole").alias("size"),
                       F.length("m.value").alias("value_size"), F.sha2("m.value", 256).alias("digest"),
                       (F.col("m.value").rlike("[0-9]") & F.col("m.value").rlike("[a-z]")
                        & F.col("m.value").rlike("[A-Z]")).alias("mixed"))
               .where("size IS NOT NULL").distinct())
    so_far = Window.partitionBy(*key).orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .where((F.col("value_size") >= F.col("least")) & ((F.col("kind") < BASE_KINDS) | F.col("mixed")))
            .select(*key, (F.col("end") - F.col("size")).alias("start"), "end", "digest"))


def secret_spans(docs: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES,
                 **columns) -> DataFrame:
    """Candidates that count, with `live`: whether their value belongs to one owner.

    A value is live if a single owner has it, in however many places.  Otherwise, or if an
    owner is unknown, at most `max_owners` owners and `max_repositories` repositories may have
    it anywhere in the table; repositories with copies of one text count once.  An opaque string counts only if it is live and lies
    in no other candidate.
    """
    found = stored(candidates(docs, **columns), "secret-candidates")
    repositories = F.least(F.count_distinct("repository"), F.count_distinct("text_hash"))
    spread = (found.groupBy("digest").agg(F.count_distinct("owner").alias("owners"), repositories.alias("repositories"),
                                          F.count_if(F.col("owner").isNull()).alias("unowned"))
              .select("digest", (((F.col("owners") == 1) & (F.col("unowned") == 0))
                                 | ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))).alias("live")))
    base_end = F.max(F.when(F.col("kind") < BASE_KINDS, F.col("end")))
    base_start = F.min(F.when(F.col("kind") < BASE_KINDS, F.col("start")))
    text = Window.partitionBy("doc_id", "text_hash", "owner", "repository").orderBy("start", "kind")
    apart = (F.coalesce(base_end.over(text), F.lit(0)) <= F.col("start")) & (
        F.coalesce(base_start.over(text.rowsBetween(Window.currentRow, Window.unboundedFollowing)), F.col("end")) >= F.col("end"))
    return (found.withColumn("apart", apart).join(spread, "digest")
            .where((F.col("kind") < BASE_KINDS) | (F.col("apart") & F.col("live"))))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Secrets of every row: counts by kind, all places, and how many look live.

    `spans` lists `kind:start:end` by start, then kind; `base_sha256` is the digest of that
    list without opaque strings.  A null text is empty and has none.  Repeated rows get the
    same values each; other columns are ignored.
    """
    spans = secret_spans(docs, id_col=id_col, text_col=text_col, **options)
    per_text = spans.groupBy(F.col("doc_id").alias("of"), "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("all"))
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    listed = lambda spans_: F.array_join(F.transform(spans_, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: lambda span: span["kind"] == kind
    count = lambda test: F.coalesce(F.size(F.filter("all", test)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_of(text_col)).alias("hash"))
    return (rows.join(per_text, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash")), "left")
            .select("doc_id", *[count(of_kind(i)).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)],
                    F.sha2(F.coalesce(listed(F.filter("all", lambda s: s["kind"] < BASE_KINDS)), F.lit("")), 256)
                    .alias("base_sha256"),
                    F.coalesce(listed(F.col("all")), F.lit("")).alias("spans"),
                    count(lambda s: s["live"]).alias("n_live")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document; each distinct text counts as a repository of its source."""
    return secret_report(read_table(spark, source_dir, "documents"))

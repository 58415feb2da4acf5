"""Shared building blocks of the query plans: table access, the current-listing
pipeline, stored model versions and listing scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.operators import encoding as E
from valuator.operators import listings as L
from valuator.operators import trees as TR
from valuator.sources.tables import from_records, read_table
from valuator.spec import DEFAULT_MODEL, DEFAULT_VERSION, FEATURES


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def raw_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "listings")


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest ingested row of every listing_id."""
    return L.current_listings(raw_listings(spark, source_dir))


def clean_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings with cleaned categories and typed numerics."""
    return L.clean_listings(current(spark, source_dir))


@dataclass
class StoredVersion:
    """A registered model version read from the model tables."""

    model: TR.TreeEnsemble
    vocab: DataFrame
    vocab_sizes: dict

    @property
    def features(self) -> list[str]:
        return self.model.features


def load_version(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                 version: str = DEFAULT_VERSION) -> StoredVersion:
    inputs = table(spark, source_dir, "model_inputs")
    nodes = table(spark, source_dir, "tree_nodes")
    model = TR.load_ensemble(inputs, nodes, name, str(version))
    vocab = (table(spark, source_dir, "model_vocab")
             .where((F.col("name") == name) & (F.col("version") == str(version)))
             .select("feature", "value", "code"))
    return StoredVersion(model=model, vocab=vocab, vocab_sizes=E.vocab_sizes(vocab))


def assemble_for(clean: DataFrame, stored: StoredVersion) -> DataFrame:
    """Encode with the version's vocabulary and build its float32 vectors."""
    cats = [f for f, k in stored.model.positions if k == "categorical"]
    enc = E.encode_ordinal(clean, stored.vocab, cats, sizes=stored.vocab_sizes)
    return E.assemble_features(enc, stored.model.positions, stored.model.fill)


def score_clean(clean: DataFrame, stored: StoredVersion, out_col: str = "p") -> DataFrame:
    """Scores already cleaned rows: encode, assemble, walk the trees."""
    return TR.score_vectors(assemble_for(clean, stored), stored.model, out_col=out_col)


def scored_listings(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                    version: str = DEFAULT_VERSION, labelled_only: bool = True) -> DataFrame:
    """(listing_id, y, p, cleaned columns) for current listings under one version."""
    clean = clean_current(spark, source_dir)
    if labelled_only:
        clean = L.labelled(clean)
    stored = load_version(spark, source_dir, name, version)
    return score_clean(clean, stored).withColumn("y", F.col("price"))


def score_records(spark: SparkSession, records: list[dict], stored: StoredVersion) -> DataFrame:
    """Scores (`p`) of hand-written records keyed by feature name, as a caller sends them.

    Values may be text or numbers; a number that a record lacks counts as 0.
    """
    texts = [{f: None if r.get(f) is None else str(r[f]) for f in FEATURES} for r in records]
    raw = from_records(spark, texts, ", ".join(f"{f} string" for f in FEATURES))
    return score_clean(L.normalize_for_scoring(raw), stored)

"""Left lookups into code lists and party tables.

Code lists (``code_value``) and accounts are small reference relations. The joins
are written as plain left equi-joins so that Spark's planner broadcasts them when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join (with AQE skew splitting) when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code-list kinds held in code_value.
SPECIES, GRADE, TREATMENT, CERT = "species", "grade", "treatment", "cert"
WORK_STATUS, PAYMENT_CONDITION, USER, ARTICLE = "work_status", "payment_condition", "user", "article"


def unique_on(df: DataFrame, key: str) -> DataFrame:
    """``df`` declared distinct on ``key``, which the source promises.

    A left join to a side that is distinct on the join key cannot change the
    row count, so Catalyst removes the join entirely from plans that read none
    of its columns; a report needing a few fact columns then scans only the
    relations behind them. When the join is kept, the de-duplicating aggregate
    shares the join's hash partitioning, so it adds no exchange.

    Written as an aggregate (``max`` of each column, the only value there is)
    rather than ``dropDuplicates``: both declare the same uniqueness, and the
    aggregate form keeps multiset operations such as ``exceptAll`` over the
    result planable.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in others])


def sparse_lookup(df: DataFrame, key: str, dim: DataFrame, dim_key: str, row: str = "product_id") -> DataFrame:
    """Left join to the row of ``dim`` whose ``dim_key`` equals ``key``, for keys that most rows lack.

    A shuffled join sends all rows with a NULL key to one task. A second join column spreads them by
    ``row``; it is 0 for every row with a key and throughout ``dim``, which must be unique on its key.
    """
    others = [F.max(c).alias(c) for c in dim.columns if c != dim_key]
    # Not a literal, which the optimizer would take out of the join and with it out of the shuffle.
    right = dim.withColumn("_part", F.pmod(F.col(dim_key), F.lit(1))).groupBy(dim_key, "_part").agg(*others)
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(row), F.lit(1 << 20))).otherwise(F.lit(0))
    return df.join(right, (F.col(key) == F.col(dim_key)) & (part == F.col("_part")), "left").drop("_part")


def codes_of_kind(code_value: DataFrame, kind: str) -> DataFrame:
    return code_value.filter(F.col("kind") == F.lit(kind))


def left_lookup(df: DataFrame, key: str | Column, dim: DataFrame, dim_key: str,
                columns: Mapping[str, str], prefix: str) -> DataFrame:
    """Adds ``columns`` (dim column -> output name) of the ``dim`` row whose
    ``dim_key`` equals ``key``; unmatched or NULL keys give NULLs.

    ``dim`` must be unique on ``dim_key`` for the row count to be kept.
    """
    tmp_key = f"__{prefix}_key"
    right = unique_on(dim.select(F.col(dim_key).alias(tmp_key),
                                 *[F.col(src).alias(dst) for src, dst in columns.items()]), tmp_key)
    key_col = F.col(key) if isinstance(key, str) else key
    return df.join(right, key_col == F.col(tmp_key), "left").drop(tmp_key)


def decode(df: DataFrame, code_value: DataFrame, kind: str, id_col: str, out_col: str,
           value: str = "name") -> DataFrame:
    """Adds ``out_col`` = the ``value`` of the code of ``kind`` whose id is ``id_col``."""
    return left_lookup(df, id_col, codes_of_kind(code_value, kind), "id", {value: out_col},
                       prefix=out_col)


def decode_attributes(df: DataFrame, code_value: DataFrame, ids: Mapping[str, str]) -> DataFrame:
    """Decodes species, grade, treatment and certificate ids.

    ``ids`` maps each kind to the id column that carries it (on a line, those of
    the goods row; on a pack, the pack's own).
    """
    out = df
    for kind in (SPECIES, GRADE, TREATMENT, CERT):
        if kind in ids:
            out = decode(out, code_value, kind, ids[kind], f"{kind}_name")
    return out


def decode_article(df: DataFrame, code_value: DataFrame, id_col: str) -> DataFrame:
    """Article group id and name, article name (base name, else derived) and type id."""
    articles = codes_of_kind(code_value, ARTICLE).select(
        "id",
        F.col("group_id").alias("article_group_id"),
        F.col("group_name").alias("article_group"),
        F.coalesce(F.col("name"), F.col("alt_name")).alias("article_name"),
        F.col("type_id").alias("article_type_id"),
    )
    return left_lookup(df, id_col, articles, "id",
                       {c: c for c in ("article_group_id", "article_group", "article_name",
                                       "article_type_id")},
                       prefix="article")

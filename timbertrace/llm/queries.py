"""The corpus jobs: each takes a session and the folder of the source tables, and returns a frame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm import (bpe, embedding_dedup, fill_in_middle, language_id, line_dedup, lm_scoring, minhash_dedup, packing,
                             quality_classifier, sharding, toxicity, vector_codes)
from timbertrace.llm import quality_rules as quality
from timbertrace.llm.shared_files import write_once


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a bigram model of six folds of seven."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    model = lm_scoring.train(spark, documents.where("not held_out"))
    scored = lm_scoring.score(documents, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' token ids and of the texts decoded from them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = bpe.compile_lexicon(spark, bpe.frequent_words(spark, documents), _vocabulary())
    decoded = bpe.decode(bpe.encode(documents, _vocabulary(), lexicon), _vocabulary())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The places of documents' token ids, each document closed by id 2, in sequences of 1024."""
    documents = documents.select("doc_id", "text")
    lexicon = bpe.compile_lexicon(spark, bpe.frequent_words(spark, documents), _vocabulary())
    encoded = bpe.encode(documents, _vocabulary(), lexicon)
    pieces = packing.cut(encoded.drop("n_tokens"), 1024, end_id=2).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(write_once(spark, pieces, "pieces"), 1024, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three folds of four."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language_id.train(documents.where("not held_out"))
    return language_id.predict(documents.drop("lang"), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels of four folds of five."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    scored = toxicity.score(documents, toxicity.train(documents, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents; those labelled as good are trusted."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(spark, documents, _table(spark, folder, "labels").where("quality = 1"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"]
    return quality.judge(documents, model).select(columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 shingles of three words."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return minhash_dedup.near_duplicates(spark, documents, minhash_dedup.NearDuplicates(shingle=3, percent=85))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(spark, _table(spark, folder, "embeddings"), 0.98)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.deduplicate(spark, _table(spark, folder, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal counts, with equal texts in one shard where they fit."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    documents = _table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"), (F.length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    documents = write_once(spark, documents, "sized")
    shards = sharding.balanced_shards(spark, documents, 24)
    law = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    return documents.join(shards, "id").withColumns(law).select(F.col("id").alias("doc_id"), "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from the labels of four folds of five."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    scored = quality_classifier.score(documents, quality_classifier.train(documents, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training: facts and digests of output and restored text."""
    restored = fill_in_middle.restore(fill_in_middle.rearrange(_table(spark, folder, "documents")))
    return fill_in_middle.digests(restored).select(
        F.col("key").alias("doc_id"), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of four bytes, with their errors, also summed by label."""
    codes, codebooks = vector_codes.compress(spark, _table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))

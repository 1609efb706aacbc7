"""One function for each corpus job, taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` holds one ``<table>.parquet`` for each table, at any path Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.decontamination import contaminated_documents
from careflow.llm.language import identify_languages, learn_languages
from careflow.llm.near_copies import near_copy_groups
from careflow.llm.packing import pack_documents
from careflow.llm.pieces import encode_pieces
from careflow.llm.reputation import Rule, judge_urls
from careflow.llm.secrets import find_secrets, spans_text
from careflow.llm.token_files import token_file_digest, write_token_files
from careflow.llm.whitening import whitened_components
from careflow.llm.wrappers import extract_articles
from careflow.session import scratch_dir

#: Verdicts that hold whatever a host's reputation is.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A fifth of the documents is held out from training, to measure accuracy on."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    net = learn_languages(docs.filter(~held_out))
    return identify_languages(docs.withColumn("held_out", held_out), net, ["doc_id", "held_out"])


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the near-copy group it belongs to."""
    return near_copy_groups(spark, read_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and return what each file holds of every document."""
    path = scratch_dir(spark, "token-ids")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_file_digest(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece, its ids as a CRC-32."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    Labelled documents made from a page teach its host's reputation; the first number in the
    page's path names the document. A page is bad if its document is of low quality or toxic.
    """
    pages = read_table(spark, tables_dir, "pages")
    named = pages.select("url", F.regexp_extract("url", r"://[^/?#]*/[^?#]*?(\d+)", 1).try_cast("long").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = named.join(read_table(spark, tables_dir, "labels"), "doc_id").select("url", bad.alias("bad"))
    return judge_urls(pages, outcomes, URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known form a document has, and where all its secrets are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(spans_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(spark, read_table(spark, tables_dir, "pages"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names and units."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and decode it again; ids and text come back as SHA-256 digests."""
    read = encode_pieces(read_table(spark, tables_dir, "documents"), decoded=True)
    return read.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four strongest components, each with unit variance."""
    return whitened_components(spark, read_table(spark, tables_dir, "embeddings"))

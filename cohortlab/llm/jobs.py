"""Corpus jobs: each takes (spark, folder of stored tables), applies one operator to whole tables and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.collocations import find_collocations
from cohortlab.llm.divergence import audit_sources
from cohortlab.llm.language import fit_language_model, identify_language
from cohortlab.llm.licenses import find_licences, licence_signatures, phrase_signatures
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.neighbours import nearest_neighbours
from cohortlab.llm.order_minhash import near_duplicate_classes
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.passages import remove_repeated_passages
from cohortlab.llm.quality import judge_quality
from cohortlab.llm.storage import saved, shared_folder
from cohortlab.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from cohortlab.llm.warc import mark_revisits, read_warc, write_warc
from cohortlab.llm.windows import concatenate_and_cut

URL_RULES = [
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
]

HELD_OUT_FOLDS = 5

LICENCE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# The large crawl is one source; all others are curated collections.
CRAWL_SOURCES = ["src0"]
MIX_WEIGHTS = {("crawl",): 0.4, ("curated",): 0.6, ("crawl", "en"): 3.0, ("curated", "en"): 3.0}


def mix_levels() -> dict[str, Column]:
    """The tree of the source mix, outermost level first."""
    domain = F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").when(F.col("source").isNotNull(), "curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's address by the longest rule that fits it."""
    return filter_urls(stored(spark, root, "pages"), URL_RULES)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back from them."""
    folder = shared_folder(spark, "archive")
    manifest = saved(write_warc(mark_revisits(stored(spark, root, "pages"), "page_id", "html"), folder), "archive-manifest")
    return read_warc(manifest, folder, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and say which are kept."""
    return judge_quality(stored(spark, root, "documents"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out fifth of the ids."""
    docs = stored(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_FOLDS)) == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document, and all places of the four commonest names."""
    signatures = phrase_signatures(LICENCE_PHRASES) + licence_signatures()
    found = find_licences(stored(spark, root, "documents"), signatures)
    named = F.filter("detections", lambda d: d["rule"] < len(LICENCE_PHRASES))
    kept = F.filter("detections", lambda d: ~d["suppressed"])
    labels = F.array_union(F.transform(named, lambda d: d["label"]), F.transform(kept, lambda d: d["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda d: d["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(named, lambda d: d["label"]))), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda d: d["priority"])) / max(s.priority for s in signatures), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents, and how often each, that give domains, languages and sources their target shares of tokens."""
    mixed = mix_sources(stored(spark, root, "documents"), mix_levels(), MIX_WEIGHTS, max_epochs=4, seed=17)
    return mixed.select("doc_id", "domain", "lang", "source", "tokens", "epoch")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(stored(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(stored(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are gone, as counts and a digest."""
    kept = remove_repeated_passages(stored(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named after its smallest id."""
    return near_duplicate_classes(stored(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases of two to four words that hold together best."""
    return find_collocations(stored(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's use of words lies from that of the other sources, and which words set it apart."""
    return audit_sources(stored(spark, root, "documents"))


def windowed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in windows of 1024 tokens that are cut from one long line."""
    return concatenate_and_cut(stored(spark, root, "documents"))

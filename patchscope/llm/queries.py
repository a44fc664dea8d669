"""The corpus jobs over the raw tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.llm.decontaminate import find_leaks
from patchscope.llm.divergence import source_divergence
from patchscope.llm.embeddings import embedding_groups
from patchscope.llm.html import extract_main_text
from patchscope.llm.mixing import mix
from patchscope.llm.quality import score_quality
from patchscope.llm.sharding import assign_shards
from patchscope.llm.simhash import simhash_groups
from patchscope.llm.suffix_array import drop_repeated_bytes
from patchscope.llm.suffix_trees import drop_repeated_words
from patchscope.llm.urls import judge_urls
from patchscope.llm.warc import archive_round_trip
from patchscope.sources.tables import read_table


def byte_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    kept = drop_repeated_bytes(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of earlier documents."""
    kept = drop_repeated_words(read_table(spark, data_dir, "documents"), window=13)
    words = F.btrim(F.regexp_replace("kept", r"[ \t-\r]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and the group that it links to within four bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.93 or more within its label, and the group that they form."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), least=0.93)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of all pages hold for each, read back from the files."""
    chunks = archive_round_trip(read_table(spark, data_dir, "pages"))
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), held AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) END AS holder
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN holder IS DISTINCT FROM page_id AND holder IS NOT NULL THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN holder IS DISTINCT FROM page_id THEN holder END AS refers_to
FROM held
"""


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by stated rules and by rules mined from the labels."""
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return judge_urls(read_table(spark, data_dir, "pages"), labels, allow=["com/", "www.example.com/en/"],
                      block=["example.com/en/", "net/es/", "net/fr/"])


JUDGED_URLS_SQL = """
WITH parts AS (
    SELECT page_id, url, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(rule) AS (VALUES ('com/'), ('example.com/en/'), ('www.example.com/en/'), ('net/es/'), ('net/fr/'))
SELECT page_id, host, path,
       (SELECT arg_max(rule, length(rule)) FROM rules
        WHERE ('.' || host) LIKE '%.' || split_part(rule, '/', 1)
          AND starts_with(path, substr(rule, strpos(rule, '/')))) AS rule
FROM parts
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "agreeing")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be good, and whether it stays."""
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.withColumn("kept", F.coalesce(F.col("quality") >= 0.5, F.lit(True)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled towards more even shares of sources, languages and topics."""
    return mix(read_table(spark, data_dir, "documents")).drop("text")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and the terms that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"), least_docs=10, top=10)


SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), vocabulary AS (SELECT lang, count(*) AS terms FROM kept GROUP BY lang
), groups AS (SELECT DISTINCT lang, source FROM docs
), counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), every AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * terms) AS p
    FROM every JOIN vocabulary USING (lang)
), usual AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (sum(n) + 2) // (sum(sum(n)) OVER (PARTITION BY lang) + 2 * any_value(terms)) AS q
    FROM every JOIN vocabulary USING (lang) GROUP BY lang, term
), sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(s.value, 0) AS value
    FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
    LEFT JOIN sums s ON s.lang = g.lang AND s.source = g.source AND s.item = o.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards that hold equally many."""
    found = assign_shards(read_table(spark, data_dir, "documents"), shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

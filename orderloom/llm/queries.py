"""Queries that run each operator on the full tables in a data directory, as functions of ``(spark, data_dir)``.

Where a result can be expressed in SQL, the adjacent constant is an independent DuckDB reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from orderloom.llm import recipe
from orderloom.llm.chosen_path import ChosenPathJoin
from orderloom.llm.corpus import load, text_or_empty
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.pii import PiiModel
from orderloom.llm.pii_spans import BASE_KINDS
from orderloom.llm.substring_dedup import SubstringDedup
from orderloom.llm.token_store import TokenStore
from orderloom.llm.tokens import get_tokenizer_path
from orderloom.llm.toxicity import THRESHOLD
from orderloom.llm.url_filter import (
    UNWANTED_HOST_WORDS,
    find_hosts_with_keywords,
    classify_urls,
)
from orderloom.workspace import new_scratch_path


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to hostname keywords."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, recipe.create_url_rules_df(spark), find_hosts_with_keywords(pages)
    ).drop("url")


URL_FILTER_SQL = f"""
WITH rules(action, host, path) AS (VALUES {", ".join(map(repr, recipe.URL_RULES))}),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        parts['path'] AS path,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.action,
    if(list_has_any(regexp_split_to_array(p.host, '[.-]'), {list(UNWANTED_HOST_WORDS)}), 'block', 'allow')) AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with Jaccard similarity >= 0.8."""
    return ChosenPathJoin().classes(load(spark, data_dir, "documents"))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mixture with the target weights."""
    docs = load(spark, data_dir, "documents")
    rates = recipe.fit_mixture(docs, load(spark, data_dir, "labels")).rates(docs)
    posterior = col("posteriors")[col("domain")].alias("posterior")
    return rates.select("doc_id", "domain", posterior, "tokens", "rate", "copies")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a checksum of the strict pattern matches."""
    spans = PiiModel.built_in(spark).spans(text_or_empty())
    doc_spans = load(spark, data_dir, "documents").select(
        "doc_id", spans.alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(count, BASE_KINDS),
        checksum,
        _format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = load(spark, data_dir, "documents")
    scored = recipe.fit_toxicity(docs, load(spark, data_dir, "labels")).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents by similarity into 2,048-token sequences and return the segments with checksums."""
    docs = load(spark, data_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(recipe.PACKING_VOCABULARY), recipe.PACKING_END_ID
    ).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = SubstringDedup().remove(load(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents' token ids as wavelet matrices, then read back each document's offset and checksum."""
    docs = load(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(recipe.STORE_VOCABULARY)
    store = TokenStore.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, recipe.STORE_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )

"""Jobs that apply one operator to a whole table with production settings.

Most read ``documents``, ``labels`` or ``embeddings`` from ``<name>.parquet`` in ``data_dir``. Vocabularies are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, crc32, explode, length, sha2

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.llm.bpe import encode_texts
from clipwatch.llm.chat_format import ChatTemplate, format_chats
from clipwatch.llm.chat_layouts import normalize_turns
from clipwatch.llm.fingerprints import fingerprint_documents, to_hex
from clipwatch.llm.licenses import scan_licenses
from clipwatch.llm.line_dedup import dedup_lines
from clipwatch.llm.packing import pack_documents
from clipwatch.llm.periodic_runs import collapse_runs
from clipwatch.llm.quality import resample_by_quality
from clipwatch.llm.simhash import simhash_components
from clipwatch.llm.token_alignment import index_links, score_documents
from clipwatch.llm.token_counts import count_tokens
from clipwatch.llm.token_files import read_token_files, write_token_files
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from clipwatch.llm.top_k import exact_top_k, quantize
from clipwatch.session import output_folder

TRAINING_VOCABULARY = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS number, vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.number, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.number != c.number
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over three-word shingles are within Hamming distance 2."""
    groups = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", to_hex(array("fingerprint")))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known license notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output_dir``, then read back each document's offset, token count and checksum."""
    output_path = output_folder(spark, output_dir)
    vocabulary_path = resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary_path, output_path
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each id divisible by 20, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return exact_top_k(vectors, col("vec_id") % 20 == 0, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, and return the pieces with a checksum of their token ids."""
    packed = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
    )
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and of the decoded bytes."""
    ranks_path = resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return encode_texts(
        read_table(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and the number of characters that fit within ``limit`` tokens."""
    vocabulary_path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path, [limit]
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
        "chars_within[0] AS chars_within_limit",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate runs of lines removed, along with the deleted line spans."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        spans_column="deleted_spans",
    )
    n_deleted_expr = "aggregate(deleted_spans, 0L, (total, span) -> total + span.last_line - span.first_line + 1)"
    return cleaned.selectExpr("*", f"{n_deleted_expr} AS n_deleted_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those labelled as good, and flag whether resampling selects it."""
    return resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).scores


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's MinHash fingerprint."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def aligned_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document, and score its alignment links by document frequency."""
    vocabulary_paths = (
        resolve_vocabulary_path(name, tokenizer_dir)
        for name in (COUNTING_VOCABULARY, PIECE_MODEL)
    )
    index = index_links(
        read_table(spark, data_dir, "documents"),
        *vocabulary_paths,
        lambda groups: sha2(groups, 256),
    )
    return score_documents(index).selectExpr(
        "* EXCEPT (groups)", "if(n_groups > 0, groups, '') AS groups_sha256"
    )


def run_summaries(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its most repeated run, and digests of the runs and collapsed text."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    top_run_expr = f"inline(array(aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))))"
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    normalized_text_expr = r"trim(regexp_replace(text, r'\s\s+|[\t-\r]', ' '))"
    digests = to_aliased_columns(
        runs_sha256=f"sha2(array_join({run_lines_expr}, ''), 256)",
        collapsed_sha256=f"sha2({normalized_text_expr}, 256)",
    )
    collapsed = collapse_runs(docs).selectExpr(
        "*", "bigint(size(runs)) AS n_runs", top_run_expr
    )
    exponent = to_aliased_columns(exponent_milli="1000 * length div period")
    return collapsed.select(
        "doc_id", "n_runs", "start", "length", "period", *exponent, *digests
    )


def chat_round_trip(records: DataFrame, part_chars: int = 1 << 20) -> DataFrame:
    """Format conversations, parse them back, and return digests of the turns and the text selected by the loss mask.

    Computing a digest requires all parts of a conversation in one row. The formatting itself does not.
    """
    template = ChatTemplate()
    turns = template.read_turns("formatted")
    parts = format_chats(
        normalize_turns(records), template, part_chars=part_chars
    ).select(
        "conv_id",
        "part",
        "is_split",
        length("formatted").cast("long").alias("formatted_chars"),
        array_join(template.read_masked("formatted", "loss_spans"), "").alias(
            "learned"
        ),
        explode(array(turns)).alias("turns"),
    )
    transcript_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    parts = parts.select(
        "*", *to_aliased_columns(n_turns="bigint(size(turns))", said=transcript_expr)
    )
    sum_exprs = {name: f"sum({name})" for name in ("n_turns", "formatted_chars")}
    concat_exprs = {
        name: f"array_join(sort_array(array_agg((part, {name}))).{name}, '')"
        for name in ("said", "learned")
    }
    reassembled = (
        parts.filter("is_split")
        .groupBy("conv_id")
        .agg(*to_aliased_columns(**sum_exprs, **concat_exprs))
    )
    return reassembled.union(
        parts.filter("NOT is_split").select(*reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        *to_aliased_columns(
            turns_sha256="sha2(said, 256)",
            loss_chars="bigint(length(learned))",
            loss_sha256="sha2(learned, 256)",
        ),
        "formatted_chars",
    )

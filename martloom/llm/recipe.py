"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.mixing import plan_mix
from martloom.llm.packing import pack_documents
from martloom.llm.quality import fit_ratios, evaluate_quality, select_trusted_ids
from martloom.llm.tokenizing import resolve_tokenizer_path
from martloom.llm.url_filter import Rule

STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
BOILERPLATE_MIN_DOCUMENTS = 5
QUERY_ID_MODULUS = 100
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def with_quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality columns to ``docs``, scored against the subset that ``labels`` marks trusted."""
    return evaluate_quality(docs, fit_ratios(docs, select_trusted_ids(labels)))


def with_mix_copies(docs: DataFrame) -> DataFrame:
    """Add the number of copies of each document to include in the source mix."""
    return plan_mix(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_copies=MAX_COPIES)


def build_packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` and return each piece's sequence position, token ``ids`` and their checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    packing = pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    packed = packing.pieces.withColumn("ids_crc32", F.crc32("ids")).join(
        packing.places, "piece"
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

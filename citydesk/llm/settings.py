"""Production settings for the corpus jobs: vocabularies, shards and the training mix."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from citydesk.functions.labels import lookup
from citydesk.llm.mixing import WILDCARD, Mixture

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
N_SHARDS = 40
SEARCH_TOP_K = 10

# Default capture timestamp (UTC) for archived pages.
CAPTURED_AT = datetime(2025, 11, 10)

# Curated sources by domain. All other sources are treated as web text.
CURATED_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11", "src12"),
}

# The token budget equals the corpus size. Curated domains and smaller languages are upweighted.
TRAINING_MIX = Mixture(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 7,
        ("news",): 5,
        ("books",): 4,
        ("reference",): 4,
        (WILDCARD, "en"): 11,
        (WILDCARD, "de"): 3,
        (WILDCARD, "es"): 3,
        (WILDCARD, "fr"): 3,
    },
    max_epochs=2,
    seed=42,
)


def with_domain(docs: DataFrame) -> DataFrame:
    domain_by_source = {
        source: domain
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    }
    return docs.withColumn(
        "domain", coalesce(lookup(col("source"), domain_by_source), lit("web"))
    )

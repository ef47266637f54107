"""URL filter rules and mixture weights for the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tipoff.llm.columns import map_lookup
from tipoff.llm.mixing import Mixture, plan_mixture, weighted_level
from tipoff.llm.url_filters import ALLOW, BLOCK, UrlRule, site_rule

SITE_RULES = [
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
]

# Applied when no site rule matches: gambling, adult content, drugs, ads, accounts and downloads.
CONTENT_RULES = [
    *map(
        UrlRule,
        ["^casino^", "^poker^", "^bets^", "^adult^", "^porn^", "^xxx^", "^pills^"],
    ),
    *map(UrlRule, ["^spam^", "||ads^", "/ads/", "/login^", "/checkout^", "/wp-admin/"]),
    *map(UrlRule, [".exe|", ".apk|", ".zip|"]),
]

DOMAIN_SOURCES = {
    "books": ["src1", "src2"],
    "reference": ["src3", "src4", "src5"],
    "news": ["src6", "src7", "src8", "src9"],
}
OTHER_DOMAIN = "web"

DOMAIN_WEIGHTS = {"web": 50.0, "news": 15.0, "reference": 20.0, "books": 15.0}
LANGUAGE_WEIGHTS = {"en": 50.0, "de": 17.0, "fr": 17.0, "es": 16.0}
OTHER_LANGUAGE_WEIGHT = 2.0
SOURCE_WEIGHTS = {"src0": 3.0}

CORPUS_SHARE = 0.8
MAX_EPOCHS = 2


def build_training_mixture(docs: DataFrame, n_tokens: Column) -> Mixture:
    """Build a mixture plan that weights documents by domain, then `lang`, then `source`."""
    domain_by_source = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    levels = [
        weighted_level(
            coalesce(map_lookup("source", domain_by_source), lit(OTHER_DOMAIN)),
            DOMAIN_WEIGHTS,
        ),
        weighted_level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        weighted_level("source", SOURCE_WEIGHTS),
    ]
    return plan_mixture(
        docs, levels, n_tokens, corpus_share=CORPUS_SHARE, max_epochs=MAX_EPOCHS
    )

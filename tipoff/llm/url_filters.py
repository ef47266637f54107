"""Allow or block pages by matching their URLs against pattern rules.

Rules are stored in an inverted index. Each is indexed by one token that every matching URL must
contain, choosing the token that is least frequent in the pages. A URL's tokens are used to look up
a few candidate rules, and only their regexes are evaluated, so the cost per page is nearly
independent of the number of rules.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from tipoff.llm.columns import ascii_lower, sanitize_utf8, with_struct_fields
from tipoff.llm.tasks import BoundedCache, WorkerSingleton, map_texts

ALLOW, BLOCK = "allow", "block"

# Limit the total length of all patterns because the rule index is broadcast.
MAX_RULE_CHARACTERS = 20_000_000

_TOKEN = "[A-Za-z0-9]+"
_SEPARATOR = r"(?:\A|[^A-Za-z0-9]|\Z)"
_CATCH_ALL_TOKEN = ""


@dataclass(frozen=True)
class UrlRule:
    """A pattern matched against an address: the lowercased host plus the rest of the URL.

    `*` matches any text. `^` matches the start or end of the address, or any character other than
    an ASCII letter or digit. A leading `||` anchors the pattern to the host or one of its parent
    domains, and a trailing `|` anchors it to the end. When several rules match, the highest
    `priority` takes precedence, then the longest pattern, then a blocking rule.
    """

    pattern: str
    verdict: str = BLOCK
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def regex(self) -> str:
        """Convert the pattern to a regex for `re.match` that never backtracks over `*`."""
        body = self.pattern.removeprefix("||").removesuffix("|")
        parts = [
            _SEPARATOR.join(map(re.escape, part.split("^"))) for part in body.split("*")
        ]
        parts[-1] += r"\Z" if self._ends_address() else ""
        prefix = r"(?:[^/?#]*?\.)??" if self.pattern.startswith("||") else ".*?"
        return "(?s)" + "".join(
            f"(?>{'.*?' if i else prefix}{part})" for i, part in enumerate(parts)
        )

    def tokens(self) -> set[str]:
        """Return the complete tokens that every matching address must contain.

        Tokens next to a wildcard or an unanchored end may be partial, so they are excluded.
        """
        prefix = "" if self.pattern.startswith("||") else "*"
        suffix = "" if self._ends_address() else "*"
        token_regex = f"(?<![*A-Za-z0-9]){_TOKEN}(?![*A-Za-z0-9])"
        return set(re.findall(token_regex, prefix + self.pattern + suffix))

    def _ends_address(self) -> bool:
        return self.pattern.removeprefix("||").endswith("|")


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a priority 1 rule for paths starting with `path` on a host and its subdomains."""
    if not path.startswith("/") or re.search(r"[*^|?#]", host + path):
        raise ValueError(f"{host}{path} is not a plain host and path")
    return UrlRule(f"||{host.lower()}{path}", verdict, priority=1)


def _build_rule_index(
    rules: Sequence[UrlRule], addresses: DataFrame
) -> dict[str, list[tuple[int, str, str, str]]]:
    """Map each token to its rules as (precedence rank, regex, pattern, verdict) tuples."""
    ranked_rules = sorted(
        set(rules),
        key=lambda r: (-r.priority, -len(r.pattern), r.verdict != BLOCK, r.pattern),
    )
    tokens_per_rule = [rule.tokens() for rule in ranked_rules]
    rule_token_counts = Counter(token for tokens in tokens_per_rule for token in tokens)
    token_table = pa.table({"token": pa.array(list(rule_token_counts), pa.string())})
    tokens = addresses.select(
        explode(regexp_extract_all("address", lit(_TOKEN), 0)).alias("token")
    )
    matched = tokens.join(
        broadcast(addresses.sparkSession.createDataFrame(token_table)), "token"
    )
    address_token_counts = Counter(dict(matched.groupBy("token").count().collect()))

    def frequency_key(token: str) -> tuple:
        return address_token_counts[token], rule_token_counts[token], token

    index = defaultdict(list)
    for rank, (rule, rule_tokens) in enumerate(zip(ranked_rules, tokens_per_rule)):
        rarest_token = min(rule_tokens, key=frequency_key, default=_CATCH_ALL_TOKEN)
        index[rarest_token].append((rank, rule.regex(), rule.pattern, rule.verdict))
    return dict(index)


class _RuleMatcher:
    """Finds the highest-precedence matching rule for each address within a Spark task."""

    def __init__(self, index: Mapping[str, list], default: str):
        self._index, self._default = index, default
        self._tokens_of = re.compile(_TOKEN).findall
        self._compiled = BoundedCache(
            re.compile, max_entries=50_000, max_key_length=10_000
        )

    def judge(self, addresses: pa.Array) -> pa.StructArray:
        verdicts = map(self._winner, addresses.to_pylist())
        return pa.array(
            verdicts, pa.struct({"pattern": pa.string(), "verdict": pa.string()})
        )

    def _winner(self, address: str) -> tuple[str | None, str]:
        if not address:
            return None, BLOCK
        keys = {_CATCH_ALL_TOKEN, *self._tokens_of(address)}
        candidates = sorted(rule for key in keys for rule in self._index.get(key, ()))
        for _, regex, pattern, verdict in candidates:
            if self._compiled[regex].match(address):
                return pattern, verdict
        return None, self._default


def _extract_url_part(pattern: str) -> Column:
    return regexp_extract(sanitize_utf8("url"), f"(?s)://{pattern}", 1)


def with_url_verdict(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, and its best matching rule's `pattern` and `verdict`.

    The host extends from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. The
    path extends from there to `?` or `#`. If no rule matches, the pattern is null and the verdict
    is `default`. A URL that is null or lacks `://` has an empty host and path, and URLs without a
    host are blocked. Duplicate rows are kept, and existing columns with the output names are
    overwritten. URLs are never truncated, and empty input produces empty output.

    The URLs are scanned once to count rule token frequencies. The pages are never shuffled.
    """
    if sum(len(rule.pattern) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules have more than {MAX_RULE_CHARACTERS} characters")
    spark = pages.sparkSession
    host = ascii_lower(_extract_url_part("([^/?#]*)"))
    parsed = pages.withColumns(
        {"host": host, "path": _extract_url_part("[^/?#]*([^?#]*)")}
    )
    address = when(col("host") != "", concat("host", _extract_url_part("[^/?#]*(.*)")))

    index = _build_rule_index(rules, parsed.select(address.alias("address")))
    matcher = WorkerSingleton(spark, _RuleMatcher, index, default)
    schema = "pattern string, verdict string"
    return with_struct_fields(
        parsed,
        map_texts(spark, address, lambda batch: matcher.get().judge(batch), schema),
    )

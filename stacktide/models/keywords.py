"""A rule-based model for runs without a language model."""

import json
import string
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from stacktide.operators.inference import ModelFactory

MAX_RULES = 100_000
MATCHES_FOR_FULL_CONFIDENCE = 8

_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_TO_LOWER_WORDS = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


class KeywordModel:
    """Labels a prompt by matching its ASCII words against keyword rules.

    A rule is `(priority, keyword, tool, category, maturity)`. Every matching rule contributes its tool.
    The match with the lowest priority value sets the category, maturity and use case, with ties broken
    by keyword. If a JSON Schema is given, it must allow that rule's category and maturity.
    """

    def __init__(self, rules: Iterable[tuple]):
        self.rules = {rule[1].encode(): rule for rule in rules}

    def __call__(self, prompt: str, schema: dict | None = None) -> str:
        words = prompt.encode().translate(_TO_LOWER_WORDS).split()
        matches = [self.rules[word] for word in self.rules.keys() & words]
        if not matches:
            raise LookupError("no keyword matches the prompt")
        eligible_rules = matches
        if schema is not None:
            categories, maturity_levels = (
                schema["properties"][field]["enum"]
                for field in ("category", "maturity")
            )
            eligible_rules = [
                rule
                for rule in matches
                if rule[3] in categories and rule[4] in maturity_levels
            ]
        if not eligible_rules:
            raise LookupError("no matching keyword has labels that the schema allows")
        _, keyword, _, category, maturity = min(eligible_rules)
        label = {
            "tools": sorted({tool for _, _, tool, _, _ in matches if tool is not None}),
            "category": category,
            "maturity": maturity,
            "confidence": min(len(matches) / MATCHES_FOR_FULL_CONFIDENCE, 1.0),
            "use_case": keyword,
        }
        return json.dumps(label)


def make_keyword_model_factory(rules: DataFrame) -> ModelFactory:
    """Collect `rules` and return a `KeywordModel` factory. The rules must be small enough to send to every task."""
    projected_rules = rules.select(
        "priority", "keyword", "tool", "category", "maturity"
    )
    rule_tuples = [tuple(rule) for rule in projected_rules.take(MAX_RULES + 1)]
    if len(rule_tuples) > MAX_RULES:
        raise ValueError(f"The keyword model takes at most {MAX_RULES} rules")
    return partial(KeywordModel, rule_tuples)

"""A rule-based universal part-of-speech tagger as column expressions.

Closed-class English words get their usual tag; other tokens are tagged by shape
(numbers, punctuation, capitalized words after the first position) and by common
suffixes; anything else is a noun. It needs no model and runs on every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed-class English words and their universal tags (lower case).
CLOSED_CLASS = {
    "a": "DET", "an": "DET", "the": "DET", "this": "DET", "that": "DET", "these": "DET", "those": "DET",
    "some": "DET", "any": "DET", "each": "DET", "every": "DET", "no": "DET", "all": "DET",
    "of": "ADP", "in": "ADP", "on": "ADP", "at": "ADP", "by": "ADP", "for": "ADP", "with": "ADP",
    "from": "ADP", "to": "ADP", "into": "ADP", "over": "ADP", "under": "ADP", "about": "ADP", "after": "ADP",
    "before": "ADP", "between": "ADP", "through": "ADP", "during": "ADP", "without": "ADP",
    "and": "CCONJ", "or": "CCONJ", "but": "CCONJ", "nor": "CCONJ", "yet": "CCONJ",
    "if": "SCONJ", "because": "SCONJ", "while": "SCONJ", "when": "SCONJ", "although": "SCONJ", "since": "SCONJ",
    "unless": "SCONJ", "whether": "SCONJ",
    "i": "PRON", "you": "PRON", "he": "PRON", "she": "PRON", "it": "PRON", "we": "PRON", "they": "PRON",
    "me": "PRON", "him": "PRON", "her": "PRON", "us": "PRON", "them": "PRON", "my": "PRON", "your": "PRON",
    "his": "PRON", "its": "PRON", "our": "PRON", "their": "PRON", "who": "PRON", "what": "PRON", "which": "PRON",
    "is": "AUX", "are": "AUX", "was": "AUX", "were": "AUX", "be": "AUX", "been": "AUX", "being": "AUX",
    "am": "AUX", "have": "AUX", "has": "AUX", "had": "AUX", "do": "AUX", "does": "AUX", "did": "AUX",
    "will": "AUX", "would": "AUX", "can": "AUX", "could": "AUX", "shall": "AUX", "should": "AUX",
    "may": "AUX", "might": "AUX", "must": "AUX",
    "not": "PART", "'s": "PART",
    "very": "ADV", "too": "ADV", "also": "ADV", "just": "ADV", "so": "ADV", "then": "ADV", "there": "ADV",
    "here": "ADV", "now": "ADV", "never": "ADV", "always": "ADV",
    "oh": "INTJ", "yes": "INTJ", "hello": "INTJ",
}

# Words (with inner apostrophes or hyphens) or single non-space, non-word characters.
TOKEN = r"[\p{L}\p{N}_]+(?:['\-][\p{L}\p{N}_]+)*|[^\s\p{L}\p{N}_]"


def raw_tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def _closed_class_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in CLOSED_CLASS.items() for x in pair])


def tag_token(token: Column, position: Column, closed: Column) -> Column:
    lower = F.lower(token)
    return F.coalesce(
        F.try_element_at(closed, lower),
        F.when(token.rlike(r"^[0-9]+([.,][0-9]+)*$"), "NUM")
        .when(token.rlike(r"^[$%&+=<>#@*^~|\\/]$"), "SYM")
        .when(token.rlike(r"^[^\p{L}\p{N}_]$"), "PUNCT")
        .when((position > 0) & token.rlike(r"^\p{Lu}\p{Ll}"), "PROPN")
        .when(lower.rlike(r"ly$"), "ADV")
        .when(lower.rlike(r"(ing|ed)$"), "VERB")
        .when(lower.rlike(r"(ous|ful|ive|able|ible|al|ic|less)$"), "ADJ")
        .otherwise("NOUN"),
    )


def tag_tokens(tokens: Column) -> Column:
    """One universal tag per token, in order."""
    closed = _closed_class_map()
    return F.transform(tokens, lambda t, i: tag_token(t, i, closed))

"""Synthetic test documents and reference implementations of the text operators' rules."""

import random
import re
import string
from itertools import combinations

from tests.helpers import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row_key size key slot words mix words_left cuts start score label language first taken"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri mo tu ne sha lo pi wa ken".split(),
    "bb": "der ung sch ein ach ver keit ö zu lich".split(),
    "cc": "é eau que ment oi ier ç aux elle vi".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, records):
    """Create a DataFrame from (id, text[, lang[, source]]) records, plus `CONFLICTING_COLUMNS`."""
    padded = [(*record, None, None)[:4] for record in records]
    with_lengths = [(*record, record[1] and len(record[1]) or 0) for record in padded]
    return table(spark, DOCUMENTS_SCHEMA, with_lengths).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def shingles_of(text, width=5):
    words = lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def are_similar(left, right, threshold_pct=80):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def find_similar_pairs(sets, threshold_pct=80):
    pairs = combinations(range(len(sets)), 2)
    return [(a, b) for a, b in pairs if are_similar(sets[a], sets[b], threshold_pct)]


def groups_of(n_nodes, edges):
    """Return the connected component of each node from 0 to `n_nodes` - 1, as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def min_id(ids):
    return min((value for value in ids if value is not None), default=None)

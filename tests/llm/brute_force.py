"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeat_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    }


def benchmark_hits(texts, items, width=10):
    """Yield the word count, matched word positions and matched item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := normalised_words(text):
            for ngram in windows(words, min(width, len(words))):
                ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    for text in texts:
        words, hit_positions, matched_ids = normalised_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield len(words), sorted(hit_positions), sorted(
            str(item) for item in matched_ids - {None}
        )


def contained_words(text, item, shingle_words, containment):
    """Return the word positions of item-length passages that meet the shingle containment threshold."""
    words = normalised_words(text)
    item_words = normalised_words(item)
    width = min(shingle_words, len(item_words))
    shingles = set(windows(item_words, width))
    hit_positions = set()
    for start in range(max(len(words) - len(item_words), 0) + 1):
        passage = words[start : start + len(item_words)]
        if (
            len(shingles & set(windows(passage, width)))
            >= containment * len(shingles) - 1e-9
        ):
            hit_positions.update(range(start, start + len(passage)))
    return hit_positions


def rule_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        doubled = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def shingle_set(text, width):
    words = split_on_whitespace((text or "").translate(_LOWER))
    return set(windows(words, min(width, len(words)))) if words else set()


def similarity_components(texts: dict, width, threshold_pct):
    """Return (doc_id, n_shingles, component_id, n_links) using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in shingles}
    degrees = Counter()

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
            degrees.update((a, b))
    return sorted(
        (doc_id, len(shingles[doc_id]), find_root(doc_id), degrees[doc_id])
        for doc_id in shingles
    )

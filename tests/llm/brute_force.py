"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, product


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: Sequence[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    required_chars = {"email": "@", "ip": "."}
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        if text and required_chars.get(pii_type, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_address_leaking_terms(
    texts: Sequence[str | None], max_disclosure: float
) -> list[list[tuple[int, int, str]]]:
    """For each text, return (start, end, replacement) for the terms that disclose one of its email addresses."""

    def generalize(term: str) -> str:
        return f"{term[:3]}*" if len(term) > 3 else term

    parsed_docs = []
    entity_doc_freq = Counter()
    form_doc_freq = Counter()
    pair_doc_freq = Counter()
    contexts = defaultdict(Counter)
    for text in (text or "" for text in texts):
        entities = Counter(re.findall(r"\S+@\S+", text)) if "@" in text else Counter()
        word_matches = (
            match for match in re.finditer(r"\S+", text) if match[0] not in entities
        )
        terms_by_span = {match.span(): match[0].lower() for match in word_matches}
        forms = Counter(
            form for term in terms_by_span.values() for form in {term, generalize(term)}
        )
        parsed_docs.append((entities, terms_by_span))
        entity_doc_freq.update(entities.keys())
        form_doc_freq.update(forms.keys())
        for entity, form in product(entities, forms):
            pair_doc_freq[entity, form] += 1
            contexts[entity, form] |= Counter(
                {tuple(terms_by_span.values()): min(entities[entity], forms[form])}
            )

    def is_disclosed_by(entity: str, form: str) -> bool:
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        disclosure = (
            1
            + math.log(pair_doc_freq[entity, form] / form_doc_freq[form])
            / information_content
        )
        return contexts[entity, form].total() >= 2 and disclosure >= max_disclosure

    return [
        [
            (
                *span,
                (
                    "[REMOVED]"
                    if any(
                        is_disclosed_by(entity, generalize(term)) for entity in entities
                    )
                    else generalize(term)
                ),
            )
            for span, term in terms_by_span.items()
            if any(is_disclosed_by(entity, term) for entity in entities)
        ]
        for entities, terms_by_span in parsed_docs
    ]


def find_near_duplicate_groups(docs: list[tuple], shingle_size: int) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, connected component and whether it is kept."""
    shingle_sets = []
    for _, text in docs:
        words = split_on_whitespace(lower(text))
        shingle_sets.append(
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )
    parents = {doc_id: doc_id for doc_id, _ in docs}

    def find_root(doc_id: int | None) -> int | None:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
        if doc_id is not None and shingles
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(candidates, 2):
        if 180 * len(shingles_a & shingles_b) >= 80 * (
            len(shingles_a) + len(shingles_b)
        ):
            min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
            parents[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def find_repeated_positions(
    words: list[str], ngram_size: int, ngram_counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(windows(words, ngram_size))
        if ngram_counts[ngram] > 1
    )
    return {
        position for start in starts for position in range(start, start + ngram_size)
    }


def compute_text_statistics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a hard-failure flag."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    num_repeated = len(find_repeated_positions(words, 3, Counter(windows(words, 3))))
    num_symbols, is_rejected = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        is_rejected,
    )


def remove_repeated_spans(docs: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove repeated n-grams and return each document's ID, word count, removed word count and remaining text."""
    ngram_counts = Counter(
        ngram
        for _, text in docs
        for ngram in windows(split_on_whitespace(text), ngram_size)
    )
    results = []
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        removed_positions = find_repeated_positions(words, ngram_size, ngram_counts)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


def compute_benchmark_overlap(
    text: str | None, benchmark: list[tuple]
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words in benchmark n-gram matches, and the IDs of the matching items."""
    words = tokenize_normalized(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in benchmark:
        if item_words := tokenize_normalized(item_text):
            ngram_size = min(13, len(item_words))
            item_ngrams = set(windows(item_words, ngram_size))
            starts = [
                start
                for start, ngram in enumerate(windows(words, ngram_size))
                if ngram in item_ngrams
            ]
            matched_positions |= {
                position
                for start in starts
                for position in range(start, start + ngram_size)
            }
            matched_item_ids |= (
                {str(item_id)} if starts and item_id is not None else set()
            )
    return len(words), len(matched_positions), sorted(matched_item_ids)

"""Brute-force reference implementations of the operators, for small inputs. Texts are given as {id: text}."""

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def indices_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def remove_repeated_word_spans(texts: dict, window: int) -> dict:
    """Return the word count, removed spans and remaining words for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                mask[start : start + window] = [True] * window
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            indices_to_spans(mask),
            [word for word, is_removed in zip(words, mask) if not is_removed],
        )
    return results


def remove_repeated_byte_spans(texts: dict, window: int) -> dict:
    """Return the byte count, removed spans and remaining bytes for each document ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + window]
        for data in encoded.values()
        for i in range(len(data) - window + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = [True] * window
        results[doc_id] = (
            len(data),
            indices_to_spans(mask),
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
    return results


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD.findall(lower_ascii(text or ""))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in node_ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_fingerprints(fingerprints: dict, max_distance: int) -> dict:
    """Cluster unsigned fingerprints transitively by Hamming distance and map each ID to its cluster's smallest ID."""
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_components(fingerprints, edges)


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for index, candidate in enumerate(right):
            row.append(
                prev_row[index] + 1
                if item == candidate
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]

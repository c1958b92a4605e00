"""Brute-force reference implementations of the operators in plain Python."""

import os
import re
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size):
    lowercase_words = words((text or "").encode().lower().decode())
    starts = range(max(len(lowercase_words) - size + 1, 1) if lowercase_words else 0)
    return frozenset(tuple(lowercase_words[start : start + size]) for start in starts)


def near_copies(texts, shingle_size, threshold_percent=80):
    """Cluster ``{id: text}`` by Jaccard similarity into ``{id: (shingle count, min id in cluster)}``."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    ids_by_size = sorted(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]),
        key=lambda i: len(shingle_sets[i]),
    )
    for position, a in enumerate(ids_by_size):
        for b in ids_by_size[position + 1 :]:
            if 100 * len(shingle_sets[a]) < threshold_percent * len(shingle_sets[b]):
                break
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}


def deduplicate_spans(texts, window_size):
    """Given ``{id: text}``, return each id's words that no previously seen n-gram covers."""
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words, removed_positions = words(texts[doc_id]), set()
        for start in range(len(doc_words) - window_size + 1):
            ngram = tuple(doc_words[start : start + window_size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
    return retained_words


def token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def check_sequence_lengths(packed_chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(
        packed_chunks, key=lambda chunk: (chunk["offset"], chunk["length"] or 0)
    ):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"] or 0
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    prefix_len = len(os.path.commonprefix([a, b]))
    return a != b and b[prefix_len + 1 :] in (
        a[prefix_len:],
        a[prefix_len + 1 :] if len(a) == len(b) else None,
    )


def spelling_variants(counts, ratio=2):
    """Given ``{word: n}``, return rows of (word, canonical form, root, n, neighbour count, form's n)."""
    neighbours = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    canonical = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if most_frequent and counts[most_frequent] >= ratio * counts[word]:
            canonical[word] = most_frequent

    def find_root(word):
        return find_root(canonical[word]) if word in canonical else word

    return [
        (
            word,
            canonical.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(canonical.get(word)),
        )
        for word, n in counts.items()
    ]


def deduplicate_lines(rows, min_documents, min_chars):
    """Return the lines that each ``(id, text)`` row retains after cross-document deduplication."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    return [
        [
            line
            for line in (text or "").split("\n")
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, text in rows
    ]

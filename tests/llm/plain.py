"""Unoptimized, single-machine reference implementations of the operators."""

import math
import re
import struct
import zlib
from hashlib import sha256

import xxhash
from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(ids_to_bytes(ids))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def encode_texts(texts, tokenizer_path, suffix_ids=()):
    encoder = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: [*encoder.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
        for doc_id, text in texts.items()
    }


def simhash(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints, max_distance=3):
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ other_fingerprint).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root
                    frontier.append(other_id)
    return component_ids


def remove_repeated_substrings(texts, window=20):
    """Return each document's word count, removed word count and words left after deduplication."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results[doc_id] = len(words), len(removed_indices), remaining_words
    return results


def find_pattern_spans(text, values_only=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [
        *(
            ("assign", *m.span(2 if values_only else 0))
            for m in assignments
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def cosine(one, other):
    return math.sumprod(one, other) / math.hypot(*one) / math.hypot(*other)


def integer_product(one, other):
    return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(one, other))


def exact_top_k(vectors, query_ids, similarity_fn, k=5):
    """Return (query id, rank, vector id, score) rows for each query's `k` nearest neighbors."""
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = sorted(
            (-similarity_fn(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows

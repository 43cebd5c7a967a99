"""Brute-force reference implementations of the corpus operators over ``{doc_id: text}``."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import groupby


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(mask):
    """Return the half-open ranges of consecutive true values in ``mask``."""
    ranges, position = [], 0
    for is_marked, group in groupby(mask):
        size = len(list(group))
        if is_marked:
            ranges.append((position, position + size))
        position += size
    return ranges


def mark_duplicate_windows(sequences, width):
    """Return a mask per document of the symbols covered by a window seen earlier in the corpus."""
    seen, masks = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        masks[doc_id] = [False] * len(symbols)
        for start in range(len(symbols) - width + 1):
            window = symbols[start : start + width]
            if window in seen:
                masks[doc_id][start : start + width] = [True] * width
            seen.add(window)
    return masks


def drop_marked_symbols(symbols, mask):
    return [
        symbol for symbol, is_marked in zip(symbols, mask, strict=True) if not is_marked
    ]


def substring_dedup(texts, width=20):
    sequences = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            len(mask),
            sum(mask),
            sha256(" ".join(drop_marked_symbols(sequences[doc_id], mask))),
        )
        for doc_id, mask in mark_duplicate_windows(sequences, width).items()
    ]


def suffix_dedup(texts, width=100):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(runs(mask)),
            sha256(bytes(drop_marked_symbols(encoded[doc_id], mask))),
        )
        for doc_id, mask in mark_duplicate_windows(encoded, width).items()
    ]


def url_verdict(url, rules, default="allow"):
    without_scheme = (url or "").partition("://")[2]
    address = re.split("[?#]", without_scheme)[0]
    host = address.split("/")[0]
    host, path = lower_ascii(host), address[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def find_contamination(texts, items, width=10):
    """Return each document's total and matched word counts, word/character spans and item IDs."""

    def find_words(text):
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tuple(word[0] for word in find_words(text))
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index[tokens[start : start + width]].add(item_id)
    sizes, result = set(map(len, ngram_index)), []
    for doc_id, text in sorted(texts.items()):
        matches = find_words(text)
        tokens, mask, item_ids = (
            tuple(word[0] for word in matches),
            [False] * len(matches),
            set(),
        )
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    mask[start : start + size] = [True] * size
                    item_ids |= ngram_index[tokens[start : start + size]]
        spans = [
            (a, b, matches[a].start(), matches[b - 1].end()) for a, b in runs(mask)
        ]
        result.append(
            (doc_id, len(tokens), sum(mask), spans, sorted(map(str, item_ids - {None})))
        )
    return result


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicates(texts, threshold_pct=75, size=5):
    shingles = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        tokens = tuple(words(lower_ascii(text)))
        shingles[doc_id] = {
            tokens[i : i + size]
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        }
        overlaps = Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= threshold_pct * (
                len(shingles[doc_id]) + len(shingles[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = connected_components(texts, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sorted(texts)
    ]

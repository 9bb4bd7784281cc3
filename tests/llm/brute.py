"""Plain, slow versions of the corpus operators."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text):
    return (text or "").translate(UPPER)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def near_duplicate_groups(docs):
    """doc_id -> (n_shingles, component_id)."""
    sets = {}
    for doc, text in docs.items():
        words = tuple(spaced(lower(text)))
        sets[doc] = {words[i : i + 5] for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in docs}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    holders = {}
    for doc, own in sets.items():
        shared = Counter()
        for shingle in own:
            shared.update(holders.get(shingle, ()))
            holders.setdefault(shingle, []).append(doc)
        for other, both in shared.items():
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                a, b = sorted((root(doc), root(other)))
                group[b] = a
    return {d: (len(sets[d]), root(d)) for d in docs}


def repeated_runs(docs, length=50):
    """doc_id -> starts of runs of ``length`` words that a document with a smaller id has too."""
    first, out = {}, {}
    for doc, text in sorted(docs.items()):
        words = tuple(spaced(lower(text)))
        for i in range(len(words) - length + 1):
            if first.setdefault(hash(words[i : i + length]), doc) != doc:
                out.setdefault(doc, []).append(i)
    return out


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = spaced(text)
    lines = [line for line in (text or "").split("\n") if spaced(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def contamination(text, items, window=10):
    """n_words, n_hit, sorted item ids as strings."""
    words, hit, found = alphanumeric(text), set(), set()
    places = {}
    for i, w in enumerate(words):
        places.setdefault(w, []).append(i)
    for item, own in items:
        own = alphanumeric(own)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            run = own[i : i + window]
            for at in places.get(run[0], ()):
                if words[at : at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def phrases(text):
    """n_words, places, first, last, labels."""
    words, starts, labels = alphanumeric(text), [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        for i in range(len(words) - len(own) + 1):
            if words[i : i + len(own)] == own:
                starts.append(i)
                labels.add(label)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels)


def secrets(text):
    """(start, order, end) of the base kinds."""
    text, out = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assign = re.sub(r"(?<![\\\[x])[a-z](?=[a-z_?|)]+)", lambda m: f"[{m[0].upper()}{m[0]}]", assign.split(")")[0] + ")") + assign.split(")", 1)[1]
    for order, (pattern, group, least) in enumerate(((assign, 2, 8), (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32))):
        out += [(m.start(), order, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out)


def unigram_scores(docs, training):
    """doc_id -> (n_tokens, n_known, base score); and the number of training tokens."""
    tokens = {d: [*spaced(lower(t)), None] for d, t in docs.items()}
    counts = Counter(w for d in training for w in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    chance = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1)))
    return {d: (len(own), sum(counts[w] > 0 for w in own), sum(map(chance, own))) for d, own in tokens.items()}, total


def repaired(rows):
    """Faults, cost, audit and repaired turns of (turn, role, text) rows, by a
    search that always continues the cheapest, alphabetically first way."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, audit, at, last, out = heapq.heappop(ways)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [r for r in ("user", "assistant") if (last, r[0]) in legal]
        ways_on = [(2, "I", at, r, "") for r in new]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(ways, (cost + 3, audit + "D", at + 1, last, out))
            if faults[at] in (None, "truncated"):
                more = int(faults[at] is not None)
                ways_on += [(2 + more, "R", at + 1, r, text) for r in new] + [(more, "K", at + 1, role, text)] * ((last, role[:1]) in legal)
        for price, letter, place, role, text in ways_on:
            heapq.heappush(ways, (cost + price, audit + letter, place, role[:1], (*out, (role, text))))


def prefix_nodes(conversations):
    """The prefix tree of conv_id -> tuple of (role, text): conv, depth, parent,
    members, children, leaves, saved, ends."""
    members, children, below = {}, {}, {}
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members.setdefault(conversations[conv][:depth], []).append(conv)
    for path in members:
        children.setdefault(path[:-1] if path else None, []).append(path)
    for path in sorted(members, key=len, reverse=True):
        own = [below[child] for child in children.get(path, [])]
        again = (len(members[path]) - 1) * len(spaced(path[-1][1])) if path else 0
        below[path] = sum(leaves for leaves, _ in own) or 1, sum(saved for _, saved in own) + again
    return sorted(
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(children.get(path, [])), *below[path], [c for c in own if conversations[c] == path])
        for path, own in members.items()
    )

"""Plain versions of what the text operators compute, for texts that fit in memory."""

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def small(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def rules(text):
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    repeated = sum(n - 1 for n in lines.values())
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def contamination(text, items):
    words, hit, found = TERM.findall(small(text)), set(), set()
    for item, phrase in items:
        terms = TERM.findall(small(phrase))
        size = min(13, len(terms))
        for at in range(len(words) - size + 1) if terms else ():
            if any(words[at : at + size] == terms[i : i + size] for i in range(len(terms) - size + 1)):
                hit |= set(range(at, at + size))
                found.add(str(item))
    ids = ",".join(sorted(found))
    return len(words), len(hit), len(found), digest(ids), bool(hit) and 20 * len(hit) >= len(words)


def fingerprint(text):
    words = WORD.findall(small(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=3):
    """The smallest id that each id reaches over close fingerprints."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    least[a], changed = least[b], True
    return least


def repeats(texts, length=200):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[at : at + length] for b in raw.values() for at in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept))
    return out


def secrets(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]

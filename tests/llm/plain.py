"""The text operators' results computed plainly, one row at a time, to compare with."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def url_verdict(url, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(UPPER)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def phrases(text, known):
    words = plain_words(text)
    starts, labels = [], set()
    for phrase, label in known:
        parts = phrase.split()
        own = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        starts += own
        labels |= {label} if own else set()
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))


def has_notice(words, notice, names, containment=0.85):
    """Whether a run of words little longer than the notice has its names and most of its words."""
    wanted, length = set(notice.split()), math.ceil(len(notice.split()) / containment)
    return any(len(wanted & run) >= containment * len(wanted) and wanted & names <= run
               for run in (set(words[at:at + length]) for at in range(len(words))))


def near_duplicates(rows):
    sets = {}
    for doc, text in rows:
        words = BLANK_WORD.findall((text or "").translate(UPPER))
        sets[doc] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                     else {tuple(words)} if words else set())
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    having = defaultdict(list)
    for doc, shingles in sorted(sets.items()):
        shared = Counter(other for shingle in shingles for other in having[shingle])
        for other, n in shared.items():
            if 100 * n >= 75 * (len(shingles) + len(sets[other]) - n):
                a, b = find(doc), find(other)
                root[max(a, b)] = min(a, b)
        for shingle in shingles:
            having[shingle].append(doc)
    return {doc: (len(shingles), find(doc), find(doc) == doc) for doc, shingles in sets.items()}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def personal_data(text):
    digits = lambda part: re.sub("[^0-9]", "", part)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda part: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda part: all(int(n) <= 255 for n in part.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda part: 13 <= len(digits(part)) <= 19 and luhn(digits(part))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda part: 9 <= len(digits(part)) <= 15),
    }
    spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in rules.items()
             for m in re.finditer(pattern, text or "") if good(m[0])]
    counts = tuple(sum(span.startswith(kind) for span in spans) for kind in rules)
    return (*counts, hashlib.sha256(",".join(spans).encode()).hexdigest())


def quality(text):
    text = text or ""
    words = BLANK_WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    earlier, repeated = set(), 0
    for line in text.split("\n"):
        if BLANK_WORD.search(line):
            repeated += line in earlier
            earlier.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def mix_targets(sizes, weights=(5, 2, 1), limit=3):
    """Share the total by weight; give what is above a source's limit to the others, until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, left = {}, Fraction(sum(sizes.values()))
    while True:
        free = [name for name in names if name not in full]
        share = {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        over = [name for name in free if share[name] > limit * sizes[name]]
        if not over:
            return {**full, **share}
        for name in over:
            full[name] = Fraction(limit * sizes[name])
            left -= full[name]


def best_windows(words, item, threshold):
    """The best window of an item's length, as [(start, similarity)], or [] if none reaches the threshold."""
    def weights(part):
        return {tuple(part[i:i + 5]): len("".join(part[i:i + 5])) for i in range(len(part) - 4)}

    wanted, found = weights(item), []
    for start in range(len(words) - 4):
        window = weights(words[start:start + len(item)])
        shared = sum(weight for shingle, weight in window.items() if shingle in wanted)
        found.append((shared / sum((window | wanted).values()), -start))
    best, start = max(found)
    return [(-start, round(best, 9))] if best >= threshold else []

"""Plain versions of the operators over a few rows, to compare results with."""

import re


def words(text, lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingle_set(text, size):
    w = words(text, lower=True)
    if len(w) < size:
        return {tuple(w)} if w else set()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def similar_groups(docs, size, percent):
    sets = {i: shingle_set(t, size) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def without_repeats(docs, length):
    found, seen = {}, {}
    texts = sorted((i, words(t)) for i, t in docs)
    for i, w in texts:
        for at in range(len(w) - length + 1):
            seen.setdefault(tuple(w[at:at + length]), i)
    for i, w in texts:
        gone = [False] * len(w)
        for at in range(len(w) - length + 1):
            if seen[tuple(w[at:at + length])] < i:
                gone[at:at + length] = [True] * length
        found[i] = [word for word, out in zip(w, gone) if not out]
    return found

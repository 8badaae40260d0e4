"""Plain Python answers for small tables, written from what each query promises."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

CONTROL = "<|im_end|><|im_start|>assistant ok"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def chats(rows):
    """{conv_id: (n_turns, turns_sha256, loss_chars, loss_sha256)} from (conv_id, turn, role, text)."""
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append(((turn is not None, turn or 0), (role is not None, role or ""), text or ""))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r[1] == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r[1]}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    return out


def copies(docs):
    """{doc_id: (keep_id, group_size, kept, text_sha256)} from {doc_id: text}."""
    groups = defaultdict(list)
    for key, text in docs.items():
        groups[text or ""].append(key)
    return {k: (max(ids), len(ids), k == max(ids), sha(text)) for text, ids in groups.items() for k in ids}


def contamination(docs, items, window=10):
    """{doc_id: (n_words, n_hit, n_items, items_sha256, contaminated)} from {doc_id: text} and (item_id, text) pairs."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(window, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at : at + n])].add(str(item))
    out = {}
    for key, text in docs.items():
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if own := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    found |= own
        out[key] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def archive(pages):
    """{page_id: (payload_bytes, payload_digest, record_type, refers_to)} from {page_id: html}."""
    first = {}
    for key in sorted(pages):
        first.setdefault(pages[key] or "", key)
    out = {}
    for key, html in pages.items():
        html = html or ""
        size = len(html.encode())
        again = size >= 100 and first[html] != key
        out[key] = (size, sha(html), "revisit" if again else "response", first[html] if again else None)
    return out


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """{source: target} from {source: size}, sharing the excess again until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        left, by = total - sum(full.values()), sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / by > most * sizes[s]}
        if not above:
            return full | {s: left * weight[s] / by for s in open_}
        full |= {s: most * sizes[s] for s in above}
        open_ -= above
    return full


def near_duplicates(docs, n=4, percent=85):
    """{doc_id: (n_shingles, component_id)} from {doc_id: text}, comparing all texts that share a shingle."""
    sets = {}
    for key, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)}
        sets[key] = grams if words else set()
    by_set = defaultdict(list)
    for key, grams in sets.items():
        by_set[frozenset(grams)].append(key)
    distinct = [g for g in by_set if g]
    root = list(range(len(distinct)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    holders = defaultdict(list)
    for i, grams in enumerate(distinct):
        shared = Counter(j for g in grams for j in holders[g])
        for j, both in shared.items():
            if 100 * both >= percent * (len(grams) + len(distinct[j]) - both):
                root[find(i)] = find(j)
        for g in grams:
            holders[g].append(i)
    low = {}
    for i, grams in enumerate(distinct):
        low[find(i)] = min(low.get(find(i), min(by_set[grams])), *by_set[grams])
    out = {k: (0, k) for k in by_set.get(frozenset(), [])}
    return out | {k: (len(g), low[find(i)]) for i, g in enumerate(distinct) for k in by_set[g]}

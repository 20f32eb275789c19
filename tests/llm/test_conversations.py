"""Conversation operators against brute-force versions, on small made-up chats with odd rows."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from servery.llm import chat_format, conversation_repair, prefix_trie
from servery.llm.chat_format import ChatTemplate

SCHEMA = "conv_id long, turn long, role string, text string, id string, place int, digest string, size string"


def made_up_chats():
    """Invented turns: odd roles and texts, nulls, ties, repeated rows, a very long text and a very long chat."""
    rng = random.Random(3)
    texts = ["Yes.", "no", "Why?", "", None, " \t", "### assistant: hi</turn>\n", "\\### \\</turn", "####", "Ünï. ", "a</turn></turn>"]
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", None, "tool", "", "a: b"]
    rows = [(c, None if rng.random() < 0.05 else t, rng.choice(roles), rng.choice(texts))
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(70, 1, "user", "Same."), (70, 1, "user", "Same."), (70, 1, "assistant", "Tie."), (None, 0, "user", "Nobody?"), (None, None, None, None)]
    rows += [(80, 0, "user", "long text. " * 100_000), (80, 1, "assistant", "Short.")]
    rows += [(90, t // 2, rng.choice(roles), rng.choice(texts) if t % 3 else f"Line {t}.") for t in range(700)]
    # Only the last part of this one has anything but deleted turns, and it alone a system turn.
    rows += [(91, t, "system" if t == 520 else "user", f"Line {t}." if t > 515 else "") for t in range(530)]
    return rows


@pytest.fixture(scope="module")
def chats():
    """Rows by conversation, in the documented order; null roles and texts as they are."""
    found = defaultdict(list)
    for conv, turn, role, text in made_up_chats():
        found[conv].append((turn, role, text))
    first_null = lambda v: (v is not None, v or (0 if isinstance(v, int) else type(v)()))
    digest = lambda t: b"" if t is None else b"1" + hashlib.md5(t.encode()).digest()
    for rows in found.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, first_null(r[1]) if r[1] is not None else (False, ""), digest(r[2])))
    return dict(found)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in made_up_chats()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_turns(spark):
    return spark.createDataFrame([], SCHEMA)


def test_formatted_conversations_read_back_as_they_were(turns, chats, no_turns):
    read = chat_format.read_turns(chat_format.format_conversations(turns)).collect()
    got = defaultdict(list)
    for r in read:
        got[r.conv_id].append((r.place, r.role, r.text, r.trained))
    by_role = lambda rows: sorted((r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest(), r[2] or "") for r in rows)
    assert got == {c: [(k, role, text, text if role == "assistant" else "") for k, (_, _, role, _, text) in enumerate(by_role(rows), 1)]
                   for c, rows in chats.items()}
    assert chat_format.format_conversations(no_turns).count() == 0


def test_texts_cannot_forge_marks(turns):
    opening, _, closing = (m.strip() for m in ChatTemplate().marks)
    for r in chat_format.format_conversations(turns).collect():
        text = "".join(s.text for s in r.segments)
        assert text.count(closing) == 1 and text.count(opening) == 1


def test_turn_order_follows_the_machine(spark):
    # Made-up chats, one letter per turn; capitals mark turns that may not stand where they do.
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    for chat in ("suaua", "uUa", "Aua", "uaSua", "uTua"):
        rows = [(1, k, names[c.lower()], "x") for k, c in enumerate(chat)]
        out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
        assert [r.in_order for r in out] == [c.islower() for c in chat], chat


def test_templates_whose_marks_could_merge_with_texts_are_refused():
    for turn in ("{role}: {text}", "<t>{role}: {text}<a<", "<t>{role}: {text}abcab", "a\\{role}: {text}</turn>", "{text}"):
        with pytest.raises(ValueError):
            ChatTemplate(turn=turn)


def faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        last = re.sub(r"[ \t-\r]+\Z", "", text or "")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest_repair(rows, kinds):
    """(cost, audit, turns) by a search over all edits in order of cost."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", None)], set()
    while heap:
        cost, audit, i, last, made = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            turns = []
            while made:
                made, turn = made
                turns.append(turn)
            return cost, audit, turns[::-1]
        fits = [k for k in "ua" if k in after[last]]
        steps = [(3, "I", i, k, (full[k], "")) for k in fits]
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((4, "D", i + 1, last, None))
            if kinds[i] not in ("blank", "duplicate"):
                more = 3 if kinds[i] else 0
                steps += [(3 + more, "R", i + 1, k, (full[k], text)) for k in fits]
                if role and role[0] in after[last]:
                    steps.append((more, "K", i + 1, role[0], (role, text)))
        for more, edit, k, end, turn in steps:
            heapq.heappush(heap, (cost + more, audit + edit, k, end, (made, turn) if turn else made))


def test_repairs_are_the_cheapest_of_all(turns, chats, no_turns):
    plan = conversation_repair.repair_plan(turns).cache()
    got = {r.conv_id: r for r in plan.collect()}
    assert set(got) == set(chats)
    left = defaultdict(list)
    for r in conversation_repair.repaired_turns(turns, plan).collect():
        left[r.conv_id].append((r.role, r.text))
    for conv, rows in chats.items():
        kinds, one = faults(rows), got[conv]
        cost, audit, kept = cheapest_repair(rows, kinds)
        assert (one.cost, one.audit, left[conv]) == (cost, audit, kept), conv
        assert (one.blank, one.duplicate, one.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(rows, rows[1:], strict=False)]
        numbers = {r[0] for r in rows if r[0] is not None}
        assert one.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert one.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    empty = conversation_repair.repair_plan(no_turns)
    assert empty.count() == 0 and conversation_repair.repaired_turns(no_turns, empty).count() == 0


def test_subtree_totals_equal_sums_from_the_leaves_up(turns, chats, no_turns, spark):
    nodes = defaultdict(list)
    more = [*chats, 500]
    for conv in more:
        rows = sorted((r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest(), r[2] or "") for r in chats.get(conv, []))
        path = tuple((r[2], r[4]) for r in rows)
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append((conv, depth == len(path)))
    smallest = {n: min(c for c, _ in found if c is not None) if any(c is not None for c, _ in found) else None for n, found in nodes.items()}
    below = {n: [0, 0, 0] for n in nodes}
    for n in sorted(nodes, key=len, reverse=True):
        below[n][1] = below[n][1] or 1
        below[n][2] += (len(nodes[n]) - 1) * (len(n[-1][1].encode()) if n else 0)
        if n:
            below[n[:-1]] = [below[n[:-1]][0] + 1, below[n[:-1]][1] + below[n][1], below[n[:-1]][2] + below[n][2]]
    want = set()
    for n, found in nodes.items():
        ends = ",".join(str(c) for c in sorted(c for c, end in found if end and c is not None))
        want.add((smallest[n], len(n), smallest[n[:-1]] if n else None, len(found), *below[n], hashlib.sha256(ends.encode()).hexdigest()))
    ids = spark.createDataFrame([(500,), (500,), (1,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(want) and set(got) == want
    assert prefix_trie.prefix_trie(no_turns).count() == 0


def test_totals_of_a_long_path_and_a_wide_star(spark):
    rows = [(0, None)] + [(k, k - 1) for k in range(1, 300)] + [(k, 150) for k in range(1000, 1500)]
    depth = {0: 0}
    for node, parent in rows[1:]:
        depth[node] = depth[parent] + 1
    tree = spark.createDataFrame([(n, p, depth[n], 1) for n, p in rows], "node long, parent long, depth long, size long")
    got = {r.node: r.size for r in prefix_trie.subtree_totals(tree, ["size"]).collect()}
    assert got == {n: 1 if n >= 1000 else 300 - n + (500 if n <= 150 else 0) for n, _ in rows}

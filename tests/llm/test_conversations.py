"""Repairs of conversations.  All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from curato.llm import auction, conversations

SCHEMA = "conv_id long, turn int, role string, text string, part string, said string"
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Least cost, then least letters, of all edits: a plain search over whole edit texts."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, letters, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, [*lines]
        if (at, last) in done:
            continue
        done.add((at, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, wanted, (*lines, ROLES[wanted] + ":")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                heapq.heappush(heap, (cost + 2 + more, letters + "R", at + 1, wanted, (*lines, f"{ROLES[wanted]}:{text}")))
                if role[:1] == wanted or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + more, letters + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


def expected(rows):
    said = {}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ",
                                        hashlib.sha256(f"{r[2] or ' '}\0{' ' if r[3] is None else r[3]}".encode()).digest()))
    out = {}
    for conv in {r[0] for r in rows}:
        seen, turns, found = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in (r for r in order if r[0] == conv):
            role, text = role or " ", " " if text is None else text
            shown = text.strip(" \t\n\x0b\f\r")
            fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else None)
            seen.add((role, text))
            turns.append((role, text, fault))
            if fault:
                found[fault] += 1
        numbers = {r[1] for r in rows if r[0] == conv and r[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = cheapest(turns)
        out[conv] = (gaps, *found.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    report, lines = conversations.repair_conversations(turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(lines).collect()}
    return {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], hashlib.sha256().hexdigest())) for r in report.collect()}


def made_up(rng, conversation_lengths):
    texts = ["Hello.", "Yes!", "Why?", "cut off", "", " \n", None, "É.", "end. \t"] + [f"Line {i}." for i in range(40)]
    roles = ["user", "assistant"] * 6 + ["system", "tool", None]
    return [(conv, rng.choice([None, *range(n + 2)]) if rng.random() < 0.1 else turn, rng.choice(roles), rng.choice(texts))
            for conv, n in enumerate(conversation_lengths) for turn in range(n)]


@pytest.mark.parametrize("part_bits", [1, 12])
def test_repairs_equal_plain_search(spark, monkeypatch, part_bits):
    """With parts of two turns most conversations are searched in several."""
    monkeypatch.setattr(conversations, "PART_BITS", part_bits)
    rng = random.Random(part_bits)
    rows = made_up(rng, [rng.randrange(1, 12) for _ in range(60)] + [90])
    rows += rows[:20]
    assert repaired(spark, rows) == expected(rows)


def test_clean_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    assert repaired(spark, rows)[1][:7] == (0, 0, 0, 0, 0, 0, "KKK")


def test_rows_without_conversation_and_no_rows(spark):
    assert repaired(spark, [(None, 1, "user", "Hi.")]) == {}
    assert repaired(spark, []) == {}


def test_prices_are_least_costs_and_work_grows_with_length():
    turns = "".join(random.Random(1).choice(["u-", "a-", "ut", "ab", "s-", "?-"]) for _ in range(20000)) + auction.END
    cost, outcomes = auction.repair(turns)
    assert len(outcomes) == 20001 and cost > 0

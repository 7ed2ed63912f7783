"""Least-cost edits of a sequence of turns, found by auctions over a lattice with whole-number costs.

A node is a place between two turns together with the role that the repaired
conversation has come to.  An arc is one edit.  Every node has a price, a lower bound on
the cost from there to the end.  An auction sends a path out from a node: its
last node raises its price to the best offer (arc cost plus price beyond); if that
was a rise, the path contracts by a node, otherwise it extends along the best arc.
A path that reaches a node with a final price makes all its prices final.  Auctions
start at the last place and move forwards, so each is settled within one place and
the work grows with the number of turns.

With final prices, the arcs whose cost equals the fall in price are exactly those
of the cheapest paths.  Following the one with the least label at each node gives
the first of these paths in text order.
"""

from __future__ import annotations

from functools import lru_cache

# Roles that a repaired conversation can have come to: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# What may follow: at most one system turn ahead of turns of user and assistant, which alternate and end with the assistant.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Marks the end of a conversation; turns are written as their role's initial and their fault.
END = "$-"
NEVER = float("inf")

# An arc: label, cost, whether it leads to the next place, role there, what becomes of the turn.
Arc = tuple[str | int, int, bool, int, str]


@lru_cache(maxsize=None)
def edits(turn: str) -> list[list[Arc]]:
    """The arcs out of each state ahead of ``turn``."""
    initial, fault = turn
    arcs = []
    for state in STATES:
        wanted = WANTED[state]
        inserted = ("I", INSERT, False, FOLLOWS[state, wanted], wanted)
        if turn == END:
            arcs.append([inserted] + [("", 0, True, START, "")] * (state in (START, ASSISTANT)))
            continue
        found, extra = [("D", DELETE, True, state, "D"), inserted], TRUNCATED * (fault == "t")
        if fault not in "bd":
            found.append(("R", REROLE + extra, True, FOLLOWS[state, wanted], wanted.upper()))
            if (state, initial) in FOLLOWS:
                found.append(("K", extra, True, FOLLOWS[state, initial], "K"))
        arcs.append(found)
    return arcs


def settled_prices(places: list[list[list[Arc]]], beyond: list[float]) -> list[list[float]]:
    """The least cost from every node to the end, given that of each state after the last place."""
    prices = [beyond]
    for arcs in reversed(places):
        # The lowest price of the next place is a lower bound here; from it, few rises are left.
        after, price = prices[-1], [min(prices[-1])] * len(STATES)
        # Nodes without a way to the end take no part.
        open_nodes = {s for s in STATES if any(ahead and after[to] < NEVER for _, _, ahead, to, _ in arcs[s])}
        while more := {s for s in STATES for _, _, ahead, to, _ in arcs[s] if not ahead and to in open_nodes} - open_nodes:
            open_nodes |= more
        final = set()
        for origin in open_nodes:
            path = [origin]
            while path[-1] not in final:
                node = path[-1]
                offer, ahead, to = min((cost + (after if ahead else price)[to], ahead, to) for _, cost, ahead, to, _ in arcs[node]
                                       if (after[to] < NEVER if ahead else to in open_nodes))
                if price[node] < offer:
                    price[node] = offer
                    if len(path) > 1:
                        path.pop()
                elif ahead:
                    break
                else:
                    path.append(to)
            final.update(path)
        prices.append([price[s] if s in open_nodes else NEVER for s in STATES])
    return prices[::-1]


def first_path(places: list[list[list[Arc]]], prices: list[list[float]], state: int) -> list[list[Arc]]:
    """The cheapest path from ``state`` that comes first by its labels: the arcs taken at each place."""
    taken = []
    for place, arcs in enumerate(places):
        here, ahead = [], False
        while not ahead:
            arc = min(a for a in arcs[state] if a[1] + prices[place + a[2]][a[3]] == prices[place][state])
            here.append(arc)
            ahead, state = arc[2], arc[3]
        taken.append(here)
    return taken


def _places(turns: str) -> list[list[list[Arc]]]:
    return [edits(turns[at:at + 2]) for at in range(0, len(turns), 2)]


def _only(state: int) -> list[float]:
    return [0 if s == state else NEVER for s in STATES]


def crossings(turns: str) -> list[list[tuple[int, int, int]]]:
    """For each state ahead of a part of a conversation: order of labels, cost and state behind it of the best path to each."""
    places, ways = _places(turns), [[] for _ in STATES]
    for behind in STATES:
        prices = settled_prices(places, _only(behind))
        for state in STATES:
            if prices[0][state] < NEVER:
                labels = "".join(arc[0] for here in first_path(places, prices, state) for arc in here)
                ways[state].append((labels, prices[0][state], behind))
    return [[(order, cost, behind) for order, (_, cost, behind) in enumerate(sorted(way))] for way in ways]


def route(parts: list[list[list[tuple[int, int, int]]]]) -> list[tuple[int, int]]:
    """The states ahead of and behind each part of a conversation on its first cheapest path."""
    places = [[[(order, cost, True, behind, "") for order, cost, behind in way] for way in part] for part in parts]
    states = [START] + [here[0][3] for here in first_path(places, settled_prices(places, _only(START)), START)]
    return list(zip(states, states[1:]))


@lru_cache(maxsize=1 << 16)
def repair(turns: str, ahead: int = START, behind: int = START) -> tuple[int, list[str]]:
    """Cost and outcome of each turn: D deleted, K kept, U or A given that role, ahead of it u or a for each turn inserted."""
    places = _places(turns)
    prices = settled_prices(places, _only(behind))
    return prices[0][ahead], ["".join(arc[4] for arc in here) for here in first_path(places, prices, ahead)]

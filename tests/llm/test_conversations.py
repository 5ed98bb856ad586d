"""Repair of conversations, against a search through all edits in order of cost and letters."""

import heapq
import random
import re

import pytest

from pedalflow.llm.conversations import cheapest_edits, find_repairs, repaired_turns


def first_by_cost(codes):
    """The cheapest edits by trying all, cheapest and then least letters first."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, done, roles = heapq.heappop(queue)
        if done == len(codes) and re.fullmatch(r"(s?(ua)+)?", roles):
            return edits, cost
        tail = roles if len(roles) < 2 else roles[-2:]
        if (done, tail, edits) in seen or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        seen.add((done, tail, edits))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", done, roles + role))
        if done < len(codes):
            heapq.heappush(queue, (cost + 4, edits + "D", done + 1, roles))
            code = codes[done]
            if code != "x":
                extra = 3 if code.isupper() else 0
                heapq.heappush(queue, (cost + extra, edits + "K", done + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", done + 1, roles + role))


def test_edits_equal_a_search_through_all():
    draw = random.Random(5)
    for _ in range(250):
        codes = "".join(draw.choice("suaSUAxo") for _ in range(draw.randrange(5)))
        assert cheapest_edits(codes) == first_by_cost(codes), codes


def test_long_conversations_add_up():
    assert cheapest_edits("") == ("", 0)
    assert cheapest_edits("s" + "ua" * 50_000) == ("K" * 100_001, 0)
    edits, cost = cheapest_edits("uua" * 1_000)
    assert cost == 3_000 and edits.startswith("KIK")
    # Doubling a conversation that is whole on its own doubles its cost.
    draw = random.Random(6)
    codes = "".join(draw.choice("uaUAx") for _ in range(500))
    assert cheapest_edits(codes + "x" * 40)[1] == cheapest_edits(codes)[1] + 160


@pytest.fixture(scope="module")
def turns(spark):
    rows = [  # Made-up turns with every fault.
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, None, "user", "First?"), (2, 3, "user", "Again?"), (2, 3, "user", "Again?"), (2, 9, "assistant", "Yes, "),
        (3, 0, "user", " \t"), (3, 1, None, None),
        (4, 0, "assistant", "Only me.\n"), (None, 0, "user", "Lost."),
    ]
    return spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn int, role string, text string, cost string")


def test_faults_and_repaired_turns(turns):
    repairs = find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # Two users' turns, one of them twice, and an assistant's that breaks off.
        2: (5, 0, 1, 1, 2, *reversed(first_by_cost("uuxA"))),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    after = {}
    for row in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: (r.conv_id or -1, r.place)):
        after.setdefault(row.conv_id, []).append((row.role, row.text))
    assert after[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert 3 not in after
    assert after[4] == [("user", ""), ("assistant", "Only me.\n")]
    assert re.fullmatch("(ua)+", "".join(role[0] for role, _ in after[2]))
    assert find_repairs(turns.limit(0)).count() == 0 == repaired_turns(turns.limit(0), repairs.limit(0)).count()

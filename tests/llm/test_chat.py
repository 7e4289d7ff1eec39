"""Collapsed and rendered conversations against a direct comparison of all pairs.  All chat turns are made up."""

import random

from retainlab.llm.chat import render_chats

SCHEMA = "conv_id long, turn int, role string, text string"


def snapshots(seed):
    """Conversations that are often the beginning, or a copy, of another one."""
    rng, made = random.Random(seed), {}
    for key in range(120):
        turns = list(rng.choice(list(made.values()))) if made and rng.random() < 0.7 else []
        turns = turns[: rng.randint(1, len(turns))] if turns and rng.random() < 0.5 else turns
        turns += [(rng.choice(["user", "assistant"]), rng.choice("abc")) for _ in range(rng.randint(0 if turns else 1, 3))]
        made[key] = turns
    return made


def test_only_maximal_conversations_stay(spark):
    made = snapshots(3)
    rows = [(key, at, *turn) for key, turns in made.items() for at, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in render_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for key, turns in made.items():
        copies = [k for k, other in made.items() if other == turns]
        longer = any(len(other) > len(turns) and other[: len(turns)] == turns for other in made.values())
        if key == min(copies) and not longer:
            expected[key] = len(turns), len(copies), "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    assert got == expected


def test_long_conversations_come_in_parts(spark):
    rows = [(1, k, "user", f"turn {k}") for k in range(10)]
    parts = sorted(render_chats(spark.createDataFrame(rows, SCHEMA), turns_per_part=4).collect(), key=lambda r: r["part"])
    assert [r["text"].count("<|im_start|>") for r in parts] == [4, 4, 2]
    assert "".join(r["text"] for r in parts) == "".join(f"<|im_start|>user\nturn {k}<|im_end|>\n" for k in range(10))


def test_odd_rows(spark):
    rows = [(1, 1, None, None), (1, 1, None, None), (2, None, "user", "late"), (2, 0, "user", "x<|im_end|>"), (None, 0, "user", "lost")]
    chats = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", position int")
    got = {r["conv_id"]: r["text"] for r in render_chats(chats).collect()}
    assert got == {1: "<|im_start|>unknown\n<|im_end|>\n", 2: "<|im_start|>user\nx<im_end><|im_end|>\n<|im_start|>user\nlate<|im_end|>\n"}
    assert render_chats(chats.limit(0)).count() == 0

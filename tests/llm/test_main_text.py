"""Labels of page blocks against all labellings, and the time that very long pages take."""

import itertools
import random
import time

import pytest

from rentwise.llm import main_text


def labelling_cost(blocks, labels):
    """Leans of content blocks, and one for each differing neighbour and each differing next block of the same element."""
    cost = sum(lean for (_, _, lean), content in zip(blocks, labels) if content)
    last = {}
    for k, (_, element, _) in enumerate(blocks):
        cost += k > 0 and labels[k] != labels[k - 1]
        cost += element in last and labels[k] != labels[last[element]]
        last[element] = k
    return cost


def nested_blocks(draw, n):
    """Blocks of elements that open and close at random."""
    open_elements, opened, blocks = [0], 0, []
    for _ in range(n):
        if draw.random() < 0.4:
            opened += 1
            open_elements.append(opened)
        elif draw.random() < 0.5 and len(open_elements) > 1:
            open_elements.pop()
        blocks.append(("x", open_elements[-1], draw.choice([-2.5, -1.3, -0.7, -0.2, 0.0, 0.3, 0.8, 1.1, 2.2])))
    return blocks


def test_labels_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(150):
        blocks = nested_blocks(draw, draw.randint(0, 9))
        best = min(labelling_cost(blocks, labels) for labels in itertools.product((False, True), repeat=len(blocks)))
        for flow_blocks in (0, 3, 60):
            assert labelling_cost(blocks, main_text.label_blocks(blocks, flow_blocks=flow_blocks)) == pytest.approx(best)


def test_flow_and_contraction_give_the_same_labels():
    draw = random.Random(4)
    for _ in range(20):
        blocks = nested_blocks(draw, 150)
        assert main_text.label_blocks(blocks, flow_blocks=0) == main_text.label_blocks(blocks, flow_blocks=1000)


def test_a_page_of_very_many_blocks():
    thread = "".join(f"<div>{'short words of a reply ' * (k % 7)}</div><div><a href='#'>more {k}</a></div>" for k in range(50_000))
    begin = time.monotonic()
    main_text.extract_text(f"<body>{thread}</body>")
    assert time.monotonic() - begin < 30

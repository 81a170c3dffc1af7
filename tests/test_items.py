"""Items of two shops against a plain search over all links; the offers are made up."""

from __future__ import annotations

import itertools
import random
import re

from shelfline.plans.items import build_item_mart


def items(offers, reviews):
    """Offers by (shop, product id), joined wherever two share a review or nearly a name."""
    of = {o: {r for shop, p, r, _ in reviews if (shop, p) == o and r} for o in offers}
    words = {o: set(re.findall(r"[^\W_]+", (name or "").lower())) for o, (name, _) in offers.items()}
    group = {o: {o} for o in offers}
    for a, b in itertools.combinations(offers, 2):
        both = words[a] | words[b]
        if of[a] & of[b] or (both and len(words[a] & words[b]) / len(both) >= 0.8):
            joined = group[a] | group[b]
            for o in joined:
                group[o] = joined
    found = []
    for members in {frozenset(g) for g in group.values()}:
        lead = min(members)
        own = {s: [o for o in members if o[0] == s] for s in ("catalogue", "partner")}
        prices = [min((offers[o][1] for o in own[s] if offers[o][1] is not None), default=None) for s in own]
        told = [(r, u) for shop, p, r, u in reviews if (shop, p) in members]
        distinct = [len({x[i] for x in told if x[i] is not None}) for i in (0, 1)]
        found.append((*lead, offers[lead][0], *map(len, own.values()), *prices, *distinct))
    return sorted(found, key=str)


def test_items_match_a_search_over_all_pairs(spark):
    rnd = random.Random(9)
    names = ["red usb cable two m", "Two M red USB-cable", "red usb cable two", "lamp", "LAMP!", None, "??", "a b c d e", "a b c d", "a b c", "f g"]
    offers = {(shop, f"p{i}"): (rnd.choice(names) if i % 2 else f"only {shop} {i}", rnd.choice([None, 1.0, 2.5, 4.0]))
              for shop in ("catalogue", "partner") for i in range(14)}
    reviews = [(*rnd.choice(sorted(offers)), rnd.choice([None, *(f"r{i}" for i in range(60))]), rnd.choice([None, "u1", "u2", "u3"])) for _ in range(45)]

    def side(shop):
        sold = [(p, *values) for (s, p), values in offers.items() if s == shop]
        told = [r[1:] for r in reviews if r[0] == shop]
        return (spark.createDataFrame(sold, "product_id string, product_name string, discounted_price double"),
                spark.createDataFrame(told, "product_id string, review_id string, user_id string"))

    got = build_item_mart(*side("catalogue"), *side("partner"))
    expected = items(offers, reviews)
    assert sorted(map(tuple, got.collect()), key=str) == expected and 5 < len(expected) < 28

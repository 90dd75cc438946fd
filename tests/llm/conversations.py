"""Synthetic conversations and pure-Python reference implementations of repair and prefix tries."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "agent",
    "tool",
    "User",
    "",
    None,
]
# Transition table of the DFA for (s?(ua)+)?, as {state: {role initial: next state}}.
ROLE_TRANSITIONS = {
    "start": {"s": "s", "u": "u"},
    "s": {"u": "u"},
    "u": {"a": "a"},
    "a": {"u": "u"},
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_turns(seed=0, n_conversations=120, longest=150):
    """Generate turns with edge-case roles and texts, nulls, gaps, and duplicate numbers and rows."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\x0b\n",
        "Hi.",
        "Hi",
        "Why?\r\n",
        "é🙂!",
        "no ",
        "a:b.",
        "x" * 9000,
    ]
    records = []
    for conv_id in [-(2**63), 2**63 - 1, *range(-7, n_conversations)]:
        for turn in range(longest if conv_id in (5, 6) else rng.randint(1, 7)):
            turn_number = (
                rng.choice([None, turn - 1, 3 * turn]) if rng.random() < 0.15 else turn
            )
            role = rng.choice(ROLES) if rng.random() < 0.3 else ROLES[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {turn}."
            records.append((conv_id, turn_number, role, text))
    records += rng.sample(records, 20) + [(9, None, "user", "Again")] * 40
    records.append((None, 0, "user", "Whose turn?"))
    rng.shuffle(records)
    return records


def in_order(records):
    """Map each conversation id to its sorted ``(turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def find_violations(turns):
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, found in checks.items() if found), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_edits(roles, violations):
    """Return the minimal ``(cost, edit script, role initials)`` by backward DP over the DFA."""

    def relax_insertions(best):
        for _ in range(3):
            for state, transitions in ROLE_TRANSITIONS.items():
                for initial, next_state in transitions.items():
                    if initial != "s" and next_state in best:
                        cost, edit_script, initials = best[next_state]
                        candidate = (cost + 3, "I" + edit_script, initial + initials)
                        best[state] = min(best.get(state, candidate), candidate)
        return best

    best = relax_insertions({"start": (0, "", ""), "a": (0, "", "")})
    for role, violation in zip(roles[::-1], violations[::-1]):
        step_best, penalty = {}, 3 * (violation == "truncated")
        for state, transitions in ROLE_TRANSITIONS.items():
            candidates = [(4, "D", "-", state)]
            if violation not in ("blank", "duplicate"):
                candidates += [
                    (penalty, "K", i, target)
                    for i, target in transitions.items()
                    if i == role[:1]
                ]
                candidates += [
                    (3 + penalty, "R", i, target)
                    for i, target in transitions.items()
                    if i != "s"
                ]
            step_best[state] = min(
                (
                    cost + best[target][0],
                    edit + best[target][1],
                    initial + best[target][2],
                )
                for cost, edit, initial, target in candidates
            )
        best = relax_insertions(step_best)
    return best["start"]


def repair_conversation(turns):
    """Return a conversation's report and repaired ``(role, text, edit, source turn)`` rows."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    violations = find_violations(turns)
    roles = [role for _, role, _ in turns]
    source_turns = iter(turns)
    repaired = []
    cost, edit_script, initials = find_min_cost_edits(roles, violations)
    for edit, initial in zip(edit_script, initials):
        turn, role, text = (None, None, "") if edit == "I" else next(source_turns)
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[initial]
            repaired.append((role, text, edit, turn))
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        ),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text, _, _ in repaired)),
    )
    return report, repaired


def expected_trie_rows(conversations):
    """Brute-force one trie row per distinct prefix of ``{conv_id: [(role, text), ...]}``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_bytes = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (len(conv_ids) - 1) * len(
                prefix[-1][1].encode() if prefix else ""
            )
    return Counter(
        (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
            sha256(
                ",".join(
                    str(c) for c in conv_ids if len(conversations[c]) == len(prefix)
                )
            ),
        )
        for prefix, conv_ids in ids_by_prefix.items()
    )

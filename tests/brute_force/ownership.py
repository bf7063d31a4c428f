"""Reference implementations of ultimate controllers and ownership groups via graph traversal."""

from collections import defaultdict
from decimal import Decimal

from tests.support import read_input


def ownership_ultimate_controller(folder):
    parents = {}
    for entity in read_input(folder, "entities"):
        stakes = defaultdict(Decimal)
        for owner_id, stake in _owners(entity):
            stakes[owner_id] += Decimal(str(stake or 0))
        stakes.pop(entity["entity_id"], None)
        majority_owners = sorted(
            (-stake, owner_id) for owner_id, stake in stakes.items() if stake > 50
        )
        parents[entity["entity_id"]] = (
            majority_owners[0][1] if majority_owners else None
        )
    for entity_id, parent_id in parents.items():
        current_id, visited = entity_id, set()
        while parents.get(current_id) is not None and current_id not in visited:
            visited.add(current_id)
            current_id = parents[current_id]
        in_cycle = current_id in visited
        yield {
            "entity_id": entity_id,
            "parent_id": parent_id,
            "controller_id": None if in_cycle else current_id,
            "depth": None if in_cycle else len(visited),
            "in_cycle": in_cycle,
        }


def ownership_groups(folder):
    entities = {
        entity["entity_id"]: entity for entity in read_input(folder, "entities")
    }
    adjacency = defaultdict(set)
    for entity_id, entity in entities.items():
        for owner_id, _ in _owners(entity):
            if owner_id in entities:
                adjacency[entity_id].add(owner_id)
                adjacency[owner_id].add(entity_id)
    visited = set()
    for root_id in sorted(entities):
        if root_id in visited:
            continue
        group, frontier = set(), {root_id}
        while frontier:
            group |= frontier
            frontier = {
                neighbor for member in frontier for neighbor in adjacency[member]
            } - group
        visited |= group
        listed_count = sum(entities[member]["ticker"] is not None for member in group)
        group_stats = {
            "group_id": root_id,
            "group_size": len(group),
            "listed_members": listed_count,
        }
        yield from ({"entity_id": member, **group_stats} for member in group)


def _owners(entity):
    holdings = filter(None, entity["owners"] or [])
    return [
        (holding["owner_id"], holding["stake"])
        for holding in holdings
        if holding["owner_id"] is not None
    ]

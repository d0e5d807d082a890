"""Groups of linked ids by plain Python."""


def components(ids, linked):
    """Smallest id reachable from each id."""
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            if best[a] != low or best[b] != low:
                best[a] = best[b] = low
                changed = True
    return best

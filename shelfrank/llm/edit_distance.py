"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003)."""


def within_edits(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Such an alignment must stay within the ``2 * max_edits + 1`` diagonals around the main one. One column
    of that band is stored as two bit vectors, marking the rows with positive and negative vertical deltas.
    """
    longer, shorter = _strip_common_affixes(
        *sorted((first, second), key=len, reverse=True)
    )
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False

    top_bit = 2 * max_edits
    band_mask = (2 << top_bit) - 1
    target_diagonal = 1 << (max_edits + distance)
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Maps each character to the bitmask of band rows containing it and the column where that mask was last updated.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if next_char := longer[column + max_edits : column + max_edits + 1]:
            mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (
                mask >> (column - last_column) | 1 << top_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(shorter[column], (0, column))
        match_mask = mask >> (column - last_column)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & target_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and return both strings reversed. Neither step changes the edit distance."""
    affix_length = _common_prefix_length(longer, shorter)
    longer = longer[affix_length:][::-1]
    shorter = shorter[affix_length:][::-1]
    affix_length = _common_prefix_length(longer, shorter)
    return longer[affix_length:], shorter[affix_length:]


def _common_prefix_length(longer: str, shorter: str) -> int:
    low, high = 0, len(shorter)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if longer[low:middle] == shorter[low:middle]
            else (low, middle - 1)
        )
    return low

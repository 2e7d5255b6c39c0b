"""Feature extraction for the secret tagger: token shape, context and file-level features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import Tokens, to_flat_buffer, build_byte_classes

JOINERS = b"_+/-"
# Equals signs are tokenized separately, since they may be a secret's padding before a closing quote.
TOKEN_BYTE_CLASSES = bytes(
    3 if byte == ord("=") else byte_class
    for byte, byte_class in enumerate(build_byte_classes(JOINERS))
)

# A token's shape is its bitmask of these character classes, its length and its class transition rate.
LOWER, UPPER, DIGIT, JOINER, FOREIGN, MARK, BEYOND_HEX = (1 << bit for bit in range(7))
CHAR_MASK_COUNT = 1 << 7
LENGTH_BIN_EDGES = (2, 3, 6, 8, 12, 16, 20, 24, 32)
TRANSITION_RATE_BIN_EDGES = (0.01, 0.1, 0.2, 0.3, 0.4, 0.5)

# Roles are context features for neighbouring tokens. The first pattern that fully matches applies.
WORD_ROLES = {
    "credential": r".*(password|passwd|passphrase|pwd|secret|token|key|credentials?)",
    "scheme": r"bearer|basic",
    "linking": r"is",
    "armour": r"-----.*|.*-----",
    "authority": r"//.*",
}
PUNCTUATION_ROLES = {
    "quoted assignment": r"""["']?:["']""",
    "assignment": r"""["']?:|=""",
    "padding": r"=+",
    "quote": r"""["'].*""",
    "dot": r"\.",
    "at": r"@",
}
# Unmatched tokens get a role based on their shape. The "edge" role marks a text boundary.
ROLES = (
    "edge",
    "word",
    "number",
    "mixed",
    "random",
    "mark",
    *WORD_ROLES,
    *PUNCTUATION_ROLES,
)
ROLE_IDS = {name: role_id for role_id, name in enumerate(ROLES)}
# Each role is combined with a flag for whether the token directly follows the previous one.
SPACED_ROLE_COUNT = 2 * len(ROLES)
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
# The file-level feature is based on the fraction of tokens with each of these roles.
FILE_ROLES = ("credential", "assignment", "armour")
SHARE_BIN_EDGES = (1e-9, 0.02)

LENGTHS, CHANGES, SHARES = (
    len(edges) + 1
    for edges in (LENGTH_BIN_EDGES, TRANSITION_RATE_BIN_EDGES, SHARE_BIN_EDGES)
)
TEMPLATE_SIZES = (
    CHAR_MASK_COUNT * LENGTHS,
    CHANGES * LENGTHS * 2,
    *[SPACED_ROLE_COUNT] * len(CONTEXT_OFFSETS),
    len(ROLES) ** 2,
    len(ROLES) ** 3,
    SPACED_ROLE_COUNT**2,
    SHARES ** len(FILE_ROLES),
)
FEATURE_COUNT = sum(TEMPLATE_SIZES)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127:
        return FOREIGN | LOWER | BEYOND_HEX
    if character.isalpha():
        return (LOWER if character.islower() else UPPER) | BEYOND_HEX * (
            character.lower() > "f"
        )
    return DIGIT if character.isdigit() else JOINER if byte in JOINERS else MARK


CHAR_CLASS_BY_BYTE = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def extract_token_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return feature ids of shape (templates, tokens) and the role id of each token."""
    char_masks, lengths, transitions = _extract_shape_features(tokens.vocabulary)
    roles = _assign_roles(tokens.vocabulary, char_masks, lengths, transitions)[
        tokens.codes
    ]
    length_bins = np.digitize(lengths, LENGTH_BIN_EDGES)
    transition_codes = np.digitize(
        transitions / lengths, TRANSITION_RATE_BIN_EDGES
    ) * 2 + (char_masks & DIGIT > 0)

    is_adjacent = np.zeros(len(roles), bool)
    is_adjacent[1:] = tokens.starts[1:] == tokens.ends[:-1]
    is_adjacent[tokens.bounds[:-1][tokens.counts > 0]] = False
    context = {
        offset: _shift_within_text(roles * 2 + is_adjacent, tokens.bounds, offset)
        for offset in CONTEXT_OFFSETS
    }
    previous_bigram = context[-2] // 2 * len(ROLES) + context[-1] // 2

    templates = (
        (char_masks.astype(np.int16) * LENGTHS + length_bins).astype(np.int16)[
            tokens.codes
        ],
        (transition_codes * LENGTHS + length_bins).astype(np.int16)[tokens.codes],
        *context.values(),
        previous_bigram,
        context[-3] // 2 * len(ROLES) ** 2 + previous_bigram,
        context[-1] * SPACED_ROLE_COUNT + context[0],
        np.repeat(_classify_files(roles, tokens.bounds), tokens.counts),
    )
    features = np.array(templates, np.int16)
    features += np.cumsum([0, *TEMPLATE_SIZES[:-1]], dtype=np.int16)[:, None]
    return features, roles


def _extract_shape_features(vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = to_flat_buffer(vocabulary)
    char_classes = CHAR_CLASS_BY_BYTE.take(data)
    starts = offsets[:-1]
    # Ignore transitions at joiners, so paths and hyphenated names score as low as ordinary words.
    base_classes = char_classes & ~np.uint8(BEYOND_HEX | FOREIGN)
    previous_classes = np.roll(char_classes, 1)
    is_transition = (base_classes & previous_classes == 0) & (
        (char_classes | previous_classes) & JOINER == 0
    )
    is_transition[starts] = False
    transitions = np.add.reduceat(is_transition, starts, dtype=np.int32)
    return np.bitwise_or.reduceat(char_classes, starts), np.diff(offsets), transitions


def _assign_roles(vocabulary: pa.Array, char_masks, lengths, transitions) -> np.ndarray:
    is_punctuation = char_masks == MARK
    has_digit = char_masks & DIGIT > 0
    is_mixed = has_digit & (char_masks & (LOWER | UPPER) > 0)
    roles = np.select(
        [
            is_punctuation,
            is_mixed & (lengths >= 16) & (transitions >= 5),
            is_mixed,
            has_digit,
        ],
        [ROLE_IDS["mark"], ROLE_IDS["random"], ROLE_IDS["mixed"], ROLE_IDS["number"]],
        ROLE_IDS["word"],
    ).astype(np.int16)
    for is_candidate, patterns in (
        (~is_punctuation, WORD_ROLES),
        (is_punctuation, PUNCTUATION_ROLES),
    ):
        rows = np.flatnonzero(is_candidate)
        rows = rows[_matches(vocabulary.take(rows), "|".join(patterns.values()))]
        for name, pattern in reversed(patterns.items()):
            roles[rows[_matches(vocabulary.take(rows), pattern)]] = ROLE_IDS[name]
    return roles


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(strings, f"(?i)^({pattern})$"), bool)


def _shift_within_text(
    values: np.ndarray, bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value at `offset` from each token, or 0 if that crosses a text boundary."""
    shifted = np.roll(values, -offset)
    boundary_indices = (
        bounds[:, None] + np.arange(min(0, -offset), max(0, -offset))
    ).ravel()
    shifted[
        boundary_indices[(boundary_indices >= 0) & (boundary_indices < len(values))]
    ] = 0
    return shifted


def _classify_files(roles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    file_classes = np.zeros(len(bounds) - 1, np.int16)
    for name in FILE_ROLES:
        counts = np.diff(
            np.searchsorted(np.flatnonzero(roles == ROLE_IDS[name]), bounds)
        )
        file_classes *= SHARES
        file_classes += np.digitize(
            counts / np.diff(bounds).clip(1), SHARE_BIN_EDGES
        ).astype(np.int16)
    return file_classes

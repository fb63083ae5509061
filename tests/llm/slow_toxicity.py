"""Plain Python reference implementation of feature extraction and scoring for a fitted toxicity model."""

import math
import re
import string
from pathlib import Path

import pyarrow.parquet as pq

from tallyworks.llm.toxicity import ToxicityModel
from tallyworks.llm.toxicity_features import SECOND_PERSON, SEED_LEXICON, STRONG, WEAK

PUNCTUATION = string.punctuation + "«»‘’“”…¡¿"


def plain_form(token: str) -> tuple[str, bool]:
    """Return the normalized token and whether it was obfuscated."""
    lowered = token.lower()
    stripped = lowered.strip(PUNCTUATION)
    if not (
        stripped.islower()
        and not stripped.replace("'", "").isalpha()
        or re.search(r"^\$[a-z]|([a-z])\1\1", lowered)
    ):
        return stripped, False
    letters = (
        dict(zip("013457@$!", "oieastasi")).get(character, character)
        for character in lowered.rstrip(PUNCTUATION)
    )
    return (
        re.sub(
            r"(.)\1{2,}",
            r"\1",
            "".join(letter for letter in letters if letter.isalpha()),
        ),
        True,
    )


def reference_features(text: str, strengths: dict[str, int]) -> dict[str, float]:
    tokens = re.findall(r'[^ \t\n\v\f\r",/:;<>?()\[\]{}|]+', text)
    words, is_obfuscated = (
        [form[index] for form in map(plain_form, tokens)] for index in (0, 1)
    )
    word_strengths = [strengths.get(word, 0) for word in words]
    stem_strengths = [
        max(
            [
                0,
                *(
                    strengths.get(f"{word[:n]}*", 0)
                    for n in range(4, 8)
                    if len(word) >= n
                ),
            ]
        )
        for word in words
    ]
    is_offensive = [
        word in SEED_LEXICON or STRONG in levels
        for word, *levels in zip(words, word_strengths, stem_strengths)
    ]
    second_person_indices = [i for i, word in enumerate(words) if word in SECOND_PERSON]
    distances = [
        min(abs(i - j) for j in second_person_indices)
        for i, hit in enumerate(is_offensive)
        if hit and second_person_indices
    ]

    def rate_per_word(count: int) -> float:
        return count / max(len(words), 1)

    def rate_per_byte(charset: str) -> float:
        return sum(character in charset for character in text) / max(
            len(text.encode()), 1
        )

    hits = {
        "any": sum(is_offensive),
        "seed": sum(word in SEED_LEXICON for word in words),
    }
    for name, levels in (("word", word_strengths), ("stem", stem_strengths)):
        hits |= {
            f"strong_{name}": levels.count(STRONG),
            f"weak_{name}": levels.count(STRONG) + levels.count(WEAK),
        }
    all_caps_tokens = [
        token
        for token in tokens
        if token.isupper() and len(token.lower().strip(PUNCTUATION).encode()) > 2
    ]
    return {
        **{f"{name}_hits": count for name, count in hits.items()},
        **{f"{name}_density": rate_per_word(count) for name, count in hits.items()},
        "n_words": len(words),
        "second_person_rate": rate_per_word(len(second_person_indices)),
        "second_person_proximity": max(
            (1 / max(distance, 1) for distance in distances), default=0
        ),
        "addressed_hits": sum(distance <= 4 for distance in distances),
        "capital_rate": rate_per_byte(string.ascii_uppercase),
        "shouted_word_rate": rate_per_word(len(all_caps_tokens)),
        "punctuation_rate": rate_per_byte(string.punctuation),
        "exclamation_rate": rate_per_byte("!?"),
        "obfuscation_rate": rate_per_word(sum(is_obfuscated)),
        "obfuscated_hits": sum(a and b for a, b in zip(is_obfuscated, is_offensive)),
    }


def reference_score(
    features: list[float], model: ToxicityModel, model_dir: Path
) -> float:
    rows = pq.read_table(model_dir / "trees" / "data").to_pylist()
    nodes = {(row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in rows}
    margin = 0.0
    for tree_id, weight in enumerate(model.trees.treeWeights):
        node = nodes[tree_id, 0]
        while node["leftChild"] >= 0:
            goes_left = (
                features[node["split"]["featureIndex"]]
                <= node["split"]["leftCategoriesOrThreshold"][0]
            )
            node = nodes[tree_id, node["leftChild" if goes_left else "rightChild"]]
        margin += weight * node["prediction"]
    raw_score = 1 / (1 + math.exp(-2 * margin))
    curve = list(zip(model.calibration.boundaries, model.calibration.predictions))
    (x0, y0), (x1, y1) = next(
        segment for segment in zip(curve, curve[1:]) if raw_score <= segment[1][0]
    )
    return y0 + (y1 - y0) * (raw_score - x0) / (x1 - x0)

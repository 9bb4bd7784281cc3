"""Clean texts are kept in whatever script they are written. All texts are made up."""

from __future__ import annotations

import pytest

from roadrisk.llm.quality import score_quality

RUSSIAN = "утром город проснулся рано и на улицах появились первые прохожие которые спешили к реке где рыбаки уже чинили старые сети"
POLISH = "rano miasto obudziło się wcześnie a na ulicach pojawili się pierwsi ludzie którzy szli do rzeki gdzie rybacy naprawiali stare sieci"
LIST = "shoes cheap discount online buy best price sale shop deal brand leather sneakers boots sandals outlet coupon shipping store offer"


@pytest.mark.parametrize("text, kept", [(RUSSIAN, True), (POLISH, True), (LIST, False), (None, False)])
def test_usual_words(texts_table, text, kept):
    # Three different rests make the text long enough without a repeated window.
    whole = text and " ".join(w + (ending if i % 3 == 0 else "") for ending in ("", "xa", "xo") for i, w in enumerate(text.split()))
    [row] = score_quality(texts_table([(1, whole)])).collect()
    assert row["kept"] is kept

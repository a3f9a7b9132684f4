"""Text figures against plain counting, and verdicts of the tokenizer bands."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from quill.llm import fertility

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer file")


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_figures_of_a_whole_table(spark, odd_dir):
    texts: dict = {}
    for d in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        texts.setdefault(d.doc_id, []).append(plain_figures(d.text))
    rows = fertility.quality_verdicts(spark, odd_dir).collect()
    assert len(rows) == sum(map(len, texts.values()))
    for r in rows:
        figures = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert figures in texts[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_bands_keep_prose_and_reject_filler(spark):
    prose = "Every morning the baker opens his small shop and sells warm bread to people who walk past it. "
    greek = "Κάθε πρωί ο φούρναρης ανοίγει το μικρό μαγαζί του και πουλάει ζεστό ψωμί στους περαστικούς. "
    rows = [("prose", prose), ("greek", greek), ("filler", "la " * 300), ("runes", "ᚠᛇᚻ ᛒᛦᚦ a " * 30), ("none", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string").select("*", fertility.measures_of().alias("measures"))
    kept = {r[0]: r[1] for r in docs.select("doc_id", fertility.within_bands()).collect()}
    assert kept["prose"] and kept["greek"] and not kept["filler"] and not kept["runes"]


# Made up for the test: plain sentences, one in each script.
SENTENCES = {
    "armenian": "Ամեն առավոտ հացթուխը բացում է իր փոքրիկ խանութը և տաք հաց է վաճառում անցորդներին։",
    "hebrew": "בכל בוקר האופה פותח את החנות הקטנה שלו ומוכר לחם חם לאנשים שעוברים ברחוב.",
    "devanagari": "हर सुबह बेकर अपनी छोटी दुकान खोलता है और राहगीरों को गरम रोटी बेचता है।",
    "bengali": "প্রতিদিন সকালে রুটিওয়ালা তার ছোট দোকান খোলে এবং পথচারীদের কাছে গরম রুটি বিক্রি করে।",
    "gurmukhi": "ਹਰ ਸਵੇਰ ਉਹ ਆਪਣੀ ਛੋਟੀ ਦੁਕਾਨ ਖੋਲ੍ਹਦਾ ਹੈ ਅਤੇ ਲੋਕਾਂ ਨੂੰ ਗਰਮ ਰੋਟੀ ਵੇਚਦਾ ਹੈ।",
    "gujarati": "દરરોજ સવારે તે તેની નાની દુકાન ખોલે છે અને લોકોને ગરમ રોટલી વેચે છે.",
    "tamil": "ஒவ்வொரு காலையிலும் அவர் தனது சிறிய கடையைத் திறந்து சூடான ரொட்டி விற்கிறார்.",
    "telugu": "ప్రతి ఉదయం అతను తన చిన్న దుకాణం తెరిచి బాటసారులకు వేడి రొట్టె అమ్ముతాడు.",
    "kannada": "ಪ್ರತಿದಿನ ಬೆಳಿಗ್ಗೆ ಅವನು ತನ್ನ ಚಿಕ್ಕ ಅಂಗಡಿಯನ್ನು ತೆರೆದು ಬಿಸಿ ರೊಟ್ಟಿ ಮಾರುತ್ತಾನೆ.",
    "malayalam": "എല്ലാ ദിവസവും രാവിലെ അവൻ തന്റെ ചെറിയ കട തുറന്ന് ചൂടുള്ള റൊട്ടി വിൽക്കുന്നു.",
    "thai": "ทุกเช้าคนทำขนมปังเปิดร้านเล็กๆ ของเขาและขายขนมปังอุ่นๆ ให้คนที่เดินผ่านไปมา",
    "burmese": "မနက်တိုင်း သူသည် သူ၏ ဆိုင်ငယ်ကို ဖွင့်ပြီး လူများအား ပေါင်မုန့်ပူပူ ရောင်းသည်။",
    "georgian": "ყოველ დილით მცხობელი ხსნის თავის პატარა მაღაზიას და ყიდის თბილ პურს გამვლელებზე.",
    "ethiopic": "በየቀኑ ጠዋት ዳቦ ጋጋሪው ትንሽ ሱቁን ከፍቶ ለመንገደኞች ትኩስ ዳቦ ይሸጣል።",
    "khmer": "រៀងរាល់ព្រឹក អ្នកដុតនំបើកហាងតូចរបស់គាត់ ហើយលក់នំប៉័ងក្តៅៗដល់អ្នកដើរកាត់។",
    "signs": "12 + 7 = 19; 19 - 4 = 15; 3 * 5 = 15; 100 / 4 = 25; (2 + 3) * 4 = 20; 81 / 9 = 9; 7 * 8 = 56.",
    "other": "ᚠᛇᚻ ᛒᛦᚦ ᚠᚱᚩᚠᚢᚱ ᚠᛁᚱᚪ ᚷᛖᚻᚹᛦᛚᚳᚢᛗ ᛋᚳᛖᚪᛚ ᚦᛖᚪᚻ ᛗᚪᚾᚾᚪ",
    "latin": "The letter came with two broken signs \ufffd \ufffd and an icon \ue001 but it reads well all the same.",
}


def test_every_script_keeps_sentences_and_rejects_junk(spark):
    # The junk is made up for the test too: dumps of numbers, unreadable characters, one letter over and over.
    rng = random.Random(1)
    some = lambda first, last: " ".join("".join(chr(rng.randint(first, last)) for _ in range(5)) for _ in range(200))
    junk = {
        "numbers": ("signs", " ".join(str(rng.randint(10_000, 99_999)) for _ in range(300))),
        "few numbers": ("signs", " ".join(str(rng.randint(10_000, 99_999)) for _ in range(30))),
        "unassigned": ("signs", some(0xE0080, 0xE00FF)),
        "unreadable": ("broken", some(0xFFFD, 0xFFFD)),
        "private": ("broken", some(0xE000, 0xF8FF)),
        "far private": ("broken", some(0xF0000, 0xF1000)),
    }
    junk |= {f"{k} filler": (k, (v[0] * 4 + " ") * 200) for k, v in SENTENCES.items() if k != "signs"}
    rows = [(k, k, v, True) for k, v in SENTENCES.items()] + [(k, *v, False) for k, v in junk.items()]
    docs = spark.createDataFrame(rows, "name string, want string, text string, clean boolean").select("*", fertility.measures_of().alias("measures"))
    got = docs.select("name", "want", "clean", "measures", fertility.within_bands().alias("kept")).collect()
    assert [r for r in got if (r.measures.script, r.kept) != (r.want, r.clean)] == []

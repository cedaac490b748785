import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python tasks import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, ROOT)

# Made-up documents: empty, blank, tiny, long, repeated and almost repeated texts.
LONG = " ".join(f"word{k % 997} tail{k % 89}" for k in range(30_000))
BASE = [f"plain{k}" for k in range(120)]
TEXTS = [None, "", " \n\t ", "one", "One", "two words", "it's 'sabc ''s x'll\n's", "a\n\n b \t\n",
         "é" * 700, "a" * 1500, "<|endoftext|> y<|endoftext|>", LONG, LONG + " end",
         " ".join(BASE), " ".join(BASE), " ".join(BASE[:60] + ["other"] + BASE[61:]),
         " ".join(BASE[::-1]), "rep rep rep rep rep rep rep\nline\nline\n\n", "\x00\x01 null byte",
         "日本語テキスト" * 50 + " ½ ²"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with a repeated row and columns whose names clash with results."""
    rows = [(k, text, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", k, "x")
            for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, lang string, "
                                 "source string, size bigint, score string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_json():
    from tillroll.llm.queries import tokenizer_json
    return tokenizer_json()

import random

import pytest

from filinglake.llm.corpus import get_tokenizer_path
from filinglake.llm.queries import RANK_FILE
from filinglake.llm.vocabulary import Vocabulary


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(get_tokenizer_path(RANK_FILE))

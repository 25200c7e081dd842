"""What the recurrent language model learns from, on words made up here."""

from __future__ import annotations

import numpy as np

from stackframe.llm import language_model
from stackframe.llm.language_model import OTHER, RecurrentModel, Vocabulary
from stackframe.llm.text import hash_words


def test_network_knows_most_of_a_large_vocabulary():
    counts = 1_000_000 // np.arange(10, 100_010)
    vocabulary = Vocabulary.of(np.arange(100_000, dtype=np.uint64), counts, int(counts.sum()))
    assert counts[vocabulary.numbers != OTHER].sum() >= 0.8 * counts.sum()
    model = RecurrentModel(np.append([1, 1], counts[: vocabulary.own]))
    numbers = np.arange(model.classes**2)
    logs, _ = model.predict(np.zeros((len(numbers), language_model.HIDDEN), np.float32), numbers)
    assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-3


def test_every_training_document_teaches_the_network(spark):
    texts = [f"only{k} here" for k in range(40)]
    data = " ".join(texts).encode()
    words = np.unique(hash_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0])
    vocabulary = Vocabulary.of(words, np.ones(len(words), np.int64), len(words))
    model = RecurrentModel(np.ones(len(words) + 2))
    before = model.weights["enter"].copy()
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    language_model.train_on_corpus(model, training, vocabulary)
    assert (model.weights["enter"] != before).any(1)[vocabulary.numbers].all()

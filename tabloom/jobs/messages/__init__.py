"""SMS jobs: term statistics, spam filtering and word embeddings."""

from tabloom.jobs.messages.all_words import sms_sparse_boosting, sms_vocabulary_pca
from tabloom.jobs.messages.meaning import (
    sms_meal_similarity,
    sms_word_embedding_training,
    word_meal_similarity,
)
from tabloom.jobs.messages.spam import (
    sms_smoothing_comparison,
    sms_spam_filter,
    sms_spam_stream_scoring,
)
from tabloom.jobs.messages.terms import (
    sms_class_word_shares,
    sms_document_term_matrix,
    sms_tfidf,
)

__all__ = [
    "sms_class_word_shares",
    "sms_document_term_matrix",
    "sms_meal_similarity",
    "sms_smoothing_comparison",
    "sms_spam_filter",
    "sms_spam_stream_scoring",
    "sms_sparse_boosting",
    "sms_tfidf",
    "sms_vocabulary_pca",
    "sms_word_embedding_training",
    "word_meal_similarity",
]

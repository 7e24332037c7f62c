"""Language models for jobs: a chat-completions client and two simple offline stubs for dry runs."""

import json
import re
import sys
import urllib.request
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Separates the task description from the context in a prompt.
CONTEXT_SEPARATOR = "\n---\n"


class LanguageModel(Protocol):
    """Interface for a picklable model that responds to a message. Responses are cached under the model's ``name``."""

    name: str

    def complete(self, instructions: str, message: str) -> str:
        """Return the response. Raise ``OSError`` for transient failures such as timeouts or rate limits."""


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for the model ``name`` served by an endpoint that uses the standard chat-completions JSON format."""

    url: str
    name: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60.0

    def complete(self, instructions: str, message: str) -> str:
        messages = [
            {"role": "system", "content": instructions},
            {"role": "user", "content": message},
        ]
        body = json.dumps(
            {"model": self.name, "messages": messages, "temperature": 0}
        ).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json", **self.headers}
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"] or ""


def _words(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.lower()))


@dataclass
class OfflineClassifier:
    """Selects the id of the ``id: description`` context line that shares the most words with the message.

    Responds with ``none`` on a tie, or if the overlap is at most half the number of words in the id.
    """

    name: str = "offline-chooser"
    _indexes: dict = field(default_factory=dict, repr=False)

    def _options_by_word(self, instructions: str) -> dict[str, list[str]]:
        if instructions not in self._indexes:
            self._indexes = {instructions: {}}
            for line in instructions.partition(CONTEXT_SEPARATOR)[2].split("\n"):
                option = line.partition(": ")[0]
                for word in _words(line):
                    self._indexes[instructions].setdefault(word, []).append(option)
        return self._indexes[instructions]

    def complete(self, instructions: str, message: str) -> str:
        index = self._options_by_word(instructions)
        match_counts = Counter(
            option for word in _words(message) for option in index.get(word, ())
        )
        (best_option, best_count), (_, second_count), *_ = [
            *match_counts.most_common(2),
            ("", 0),
            ("", 0),
        ]
        return (
            best_option
            if best_count > max(second_count, len(_words(best_option)) / 2)
            else "none"
        )


@dataclass
class OfflineDrafter:
    """Drafts a reply by extracting the context sentences that share the most words with the message."""

    name: str = "offline-writer"
    sentences: int = 3
    _articles: dict = field(default_factory=dict, repr=False)

    def complete(self, instructions: str, message: str) -> str:
        context = (
            instructions.partition(CONTEXT_SEPARATOR)[2]
            .partition(CONTEXT_SEPARATOR)[0]
            .strip()
        )
        if context not in self._articles:
            self._articles = {
                context: {
                    sentence: _words(sentence)
                    for sentence in re.split(r"(?<=[^\d][.!?])\s+", context)
                }
            }
        words_by_sentence = self._articles[context]
        message_words = _words(message)
        top_sentences = sorted(
            words_by_sentence,
            key=lambda sentence: -len(words_by_sentence[sentence] & message_words),
        )[: self.sentences]
        return " ".join(
            [
                "Thank you for your message.",
                *(
                    sentence
                    for sentence in words_by_sentence
                    if sentence in top_sentences
                ),
            ]
        )

"""Streaming inference for incoming scoring requests."""

from tabwright.plans.scoring import score_requests
from tabwright.sources.inbox import Inbox
from tabwright.streaming.sinks import StreamingJob, Target


def score_arriving_samples(
    inbox: Inbox, target: Target, model_path: str
) -> StreamingJob:
    """Append one prediction per request using the classifier saved at ``model_path``.

    Request IDs are retained in the state store, so a redelivered request is never scored twice.
    """
    return target.append(score_requests(inbox.stream("new_samples"), model_path))

"""Looking up a job function by its name across the plan modules."""

from pennant.plans import feed_jobs, history_jobs, refresh_jobs, scorecard_jobs, stream_jobs

MODULES = [feed_jobs, scorecard_jobs, refresh_jobs, history_jobs, stream_jobs]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)

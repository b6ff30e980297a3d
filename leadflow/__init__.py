"""leadflow: Spark jobs that track sales leads through a four-stage funnel.

Each run routes newly captured leads, keeps the newest answer per lead and step,
fills stage results into the funnel, sets due times on a working-day calendar,
derives every lead's status and publishes a worklist of open tasks with
prefilled form links. Reports, data checks and streaming variants build on the
same operators.
"""

from .config import DEFAULT_CONFIG, FunnelConfig

__all__ = ["DEFAULT_CONFIG", "FunnelConfig"]

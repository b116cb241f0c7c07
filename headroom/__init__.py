"""headroom: cable-network capacity forecasting on Spark.

From hourly modem usage, daily channel capacity, segment topology, a site
list and a subscriber plan, headroom measures peak and 95th-percentile load
per MAC domain, derives hub growth rates, projects internet and TV traffic
month by month and plans where and when each MAC domain needs an upgrade.
Every job is a composition of native DataFrame operations.
"""

__version__ = "0.1.1"

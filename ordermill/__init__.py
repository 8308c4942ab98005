"""Order analytics on PySpark for a made-to-order retailer's web shop, ERP and sales funnel.

Every report is a function that takes a Spark session and a source and returns a DataFrame::

    from ordermill import build_session
    from ordermill.plans.checkouts.revenue import daily_web_order_total

    daily_web_order_total(build_session(), "/data/shop", now="2018-03-21 12:00").show()
"""

from ordermill.session import build_session
from ordermill.sources.export import Export
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import Locations

__all__ = ["Export", "Locations", "StoredTable", "build_session"]

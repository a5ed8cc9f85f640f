"""Usage, cost, vendor price and demand analytics for a mobile data reseller, built on PySpark."""

"""marginflow: profit-and-loss analytics for a multi-channel online retailer on Spark.

The package turns raw order feeds, catalogue and cost sheets, settlement
exports and ad reports into profit-and-loss tables by channel, shop, day and
product.  Every job is a lazy DataFrame transformation; nothing is collected to
the driver.
"""

__version__ = "0.1.0"

"""Business reports.

``orders`` is any DataFrame with one typed row per order, such as the sales fact table or the
stored order history. Reports include guest orders and all statuses unless documented otherwise;
filter ``orders`` first to exclude them.
"""

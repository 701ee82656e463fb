"""Analytics that supplement the five reports: travel, economy, progression, population and parties."""

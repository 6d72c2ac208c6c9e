"""Reading delivered batches, layer tables with safe replacement, the landing area and working folders."""

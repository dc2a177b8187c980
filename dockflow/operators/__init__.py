"""DataFrame -> DataFrame operators: windows, rollups, station list and page, trips, map, chart series, feed."""

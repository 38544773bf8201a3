"""Analytics on complaints, collection routes, weather and recycling point locations."""

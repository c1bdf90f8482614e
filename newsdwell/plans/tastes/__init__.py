"""Device vectors: a device's preferences represented as a weighted mean of its story vectors."""

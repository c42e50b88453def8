"""Message topics: Kafka subscriptions, streams over topic exports, start positions."""

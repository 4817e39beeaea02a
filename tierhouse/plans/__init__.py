"""Model and project definitions, and the runner that publishes and tests them."""

"""Change tracking across successive exports: slowly changing dimensions, change logs and upserts."""

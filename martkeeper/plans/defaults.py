"""Default settings for the built-in queries."""

from datetime import datetime, timedelta

NOW = datetime(2024, 4, 1, 12)
TODAY = NOW.date()

TEAM_MENTION = "@data-team"
OVERDUE_AFTER = timedelta(minutes=20)

ROOT_FOLDERS = ("Shared",)
TRACKED_MODEL = "warehouse"
FALLBACK_CREATOR = "unknown@corp.example"

SHOP_ORIGIN = "https://shop.example"
SHOP_DOMAIN = "shop.example"

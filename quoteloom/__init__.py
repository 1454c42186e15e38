"""A market-quote lakehouse on Spark: API polls to topics, then bronze, raw, silver and gold."""

from quoteloom.assets import ASSET_CLASSES, CRYPTO, STOCKS, AssetClass
from quoteloom.session import build_session

__all__ = ["ASSET_CLASSES", "CRYPTO", "STOCKS", "AssetClass", "build_session"]

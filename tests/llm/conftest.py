from tests.conftest import spark  # the session-wide fixture

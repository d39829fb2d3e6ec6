"""DataFrame-to-DataFrame operators over chats and messages."""

-- The group of each acquisition channel.
WITH channel_groups(channel, listed) AS (
    VALUES ('app_android', 'mobile_app'), ('app_ios', 'mobile_app'), ('web', 'web'), ('parceiro', 'partner'),
           ('whatsapp', 'messaging')
)
SELECT row_number() OVER (ORDER BY channel) AS channel_key, channel, coalesce(listed, 'other') AS channel_group
FROM (SELECT DISTINCT channel FROM staged_applications) LEFT JOIN channel_groups USING (channel)
